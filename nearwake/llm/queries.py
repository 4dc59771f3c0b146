"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and reads full Parquet tables.

=============  ==========================================
``documents``  ``doc_id, text, lang, source, n_chars``
``labels``     ``doc_id, quality``, for some documents
``embeddings`` ``vec_id, embedding``
``benchmark``  ``text``, from the target distribution
=============  ==========================================
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake.llm import (
    bpe,
    gray_index,
    importance,
    licences,
    lines,
    minhash,
    mixing,
    pii,
    quality,
    search,
)
from nearwake.llm.columns import to_hex, word_count
from nearwake.plans.inputs import table_path
from nearwake.workspace import materialize

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def default_tokenizer() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, excluding the ``held_out`` third from training."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.selectExpr("doc_id", f"{HELD_OUT} AS held_out", "score", "predicted")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates, linking documents at Jaccard >= 0.85 on three-word shingles."""
    return minhash.near_duplicate_groups(read(spark, data_dir, "documents"), 3, 0.85)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = via),
components AS (SELECT doc_id, min(via) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM documents JOIN components USING (doc_id) LEFT JOIN sizes USING (doc_id)
"""


def summarise_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-only matches."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    kinds = pii.PATTERN_ONLY_KINDS
    return pii.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, and all matches as ``licence:dice:start:end``."""
    match_expr = (
        "concat_ws(':', found.licence, round(found.dice, 4), found.start, found.end)"
    )
    return licences.scan_licences(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "bigint(size(licences)) AS n_licences",
        "get(licences, 0).licence AS licence",
        "get(licences, 0).dice AS dice",
        f"array_join(transform(licences, found -> {match_expr}), ',') AS matches",
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each id divisible by 20.

    Components are first quantized to integers in units of 1/64.
    """
    quantize_expr = "IF(abs(x) < double('Infinity'), floor(64 * double(x)), NULL)"
    vectors = read(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, x -> {quantize_expr}) AS embedding"
    )
    return search.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents")
    return bpe.encode_and_decode(docs, tokenizer or default_tokenizer()).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one word."""
    deduplicated = lines.remove_repeated_lines(read(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_exact", "n_near", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``taken`` from each document for a mix the size of the corpus.

    Sources are weighted 5, 2, 1, 5, ... in name order and repeated at most three times.
    """
    docs = read(spark, data_dir, "documents").withColumn("size", word_count())
    doc_sizes = materialize(
        docs.selectExpr("doc_id", "source", "size", "xxhash64(text) AS text_hash")
    )
    weights = mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHT_CYCLE)
    return mixing.mix_sources(
        doc_sizes, weights, identity=["doc_id", "text_hash"]
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by unigram similarity to the benchmark and importance-sample 10%."""
    docs = read(spark, data_dir, "documents")
    model = importance.fit_importance_model(
        docs, read(spark, data_dir, "benchmark"), max_words=1
    )
    return importance.sample_by_importance(
        docs, model, share=0.1, min_words=20, seed=2024
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash of three-word shingles and group by Hamming distance <= 2."""
    groups = gray_index.simhash_groups(read(spark, data_dir, "documents"), 3, radius=2)
    return groups.withColumn("fingerprint", to_hex("fingerprint"))
