"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. All stages but the last return the ``documents`` schema.
Every stage accepts text of any length, ignores extra columns, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake.llm import bpe, lines, minhash, mixing, quality, queries
from nearwake.llm.columns import word_count
from nearwake.session import build_session
from nearwake.workspace import ScratchSpace, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty ones.

    Duplicate rows get the same prediction, and rows with a null id are scored normally.
    """
    labels = queries.read(spark, sf_dir, "labels").filter(f"NOT {queries.HELD_OUT}")
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    return scored.filter("predicted = 1").select(DOCUMENT_COLUMNS)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update ``n_chars``, and drop documents that lose every line.

    Texts that are null or contain no words are unchanged. Null ids sort last. Rows with the same
    id and text count as one document, so they are not deduplicated against each other.
    """
    cleaned = lines.remove_repeated_lines(docs).filter(
        "n_exact + n_near < greatest(n_lines, 1)"
    )
    n_chars = F.expr("IF(n_exact + n_near > 0, length(text), n_chars)")
    return cleaned.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity).

    Texts that are null or contain no words never match other documents and are kept. Null ids
    sort last, and rows with the same id and text are deduplicated to one.
    """
    return minhash.drop_near_duplicates(docs.select(DOCUMENT_COLUMNS), 5, 0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, up to three copies, to match the source weights.

    A null source forms its own group. Texts that are null or contain no words do not count toward
    their source's size. Rows with the same id and text get the same number of copies.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHT_CYCLE)
    with_size = docs.withColumns(
        {"size": word_count(), "text_hash": F.xxhash64("text")}
    )
    mixed = mixing.mix_sources(with_size, weights, identity=["doc_id", "text_hash"])
    return mixing.explode_copies(mixed).select(DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, with ``round_trips`` flagging whether decoding reproduces the text.

    Null text is treated as empty and yields no tokens. Duplicate rows and null ids are preserved.
    """
    return bpe.encode_and_decode(docs, queries.default_tokenizer()).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, persisting each result until the next stage completes."""
    docs = queries.read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace() as scratch:
        for stage in upstream_stages:
            docs, previous_docs = scratch.keep(stage(spark, docs, sf_dir)), docs
            scratch.release(previous_docs)
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
