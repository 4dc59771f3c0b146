"""Tests for the built-in corpus queries and the pipeline on sample, handcrafted and empty tables."""

from __future__ import annotations

import hashlib
import math
import zlib
from itertools import cycle
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from nearwake.llm import licences, quality, queries
from nearwake.workspace import materialize
from tests.builders import values
from tests.comparing import assert_same_rows
from tests.llm import (
    test_gray_index,
    test_importance,
    test_licences,
    test_lines,
    test_minhash,
    test_mixing,
    test_pii,
    test_quality,
    test_search,
)
from tests.llm.corpus import hamming_groups, prose, table
from tests.llm.test_quality import LABEL_SCHEMA, junk

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def join_with_input(
    result_df, data_dir: str, table_name: str = "documents"
) -> pd.DataFrame:
    input_pdf = pd.read_parquet(f"{data_dir}/{table_name}.parquet")
    joined = result_df.toPandas().merge(input_pdf, on="doc_id", suffixes=("_new", ""))
    assert len(joined) == len(input_pdf)
    return joined


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
        (queries.best_inner_products, queries.TOP_INNER_PRODUCTS_SQL),
    ],
    ids=["near_duplicates", "best_inner_products"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, sample_dir).toArrow(), conn.sql(sql).to_arrow_table()
        )


def test_quality_model_is_accurate_on_held_out_labels(spark, sample_dir):
    rows = join_with_input(
        queries.compute_quality_scores(spark, sample_dir), sample_dir, "labels"
    )
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in rows.doc_id
    ]
    held_out = rows[rows.held_out]
    assert (held_out.predicted == held_out.quality).mean() >= 0.95


def test_pii_digests_match_brute_force(spark, sample_dir):
    for row in join_with_input(
        queries.summarise_personal_data(spark, sample_dir), sample_dir
    ).itertuples():
        spans = test_pii.brute_force(row.text)
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == digest(",".join(span_strings))
        assert set(span_strings) <= set(row.spans.split(","))
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)


def test_detects_licences_in_documents_with_notices(spark, sample_dir):
    rows = join_with_input(queries.licence_notices(spark, sample_dir), sample_dir)
    assert (
        rows[rows.text.str.contains("Released under the MIT License")]
        .licence.eq("MIT")
        .all()
    )
    assert rows[rows.n_licences > 0].text.str.contains("(?i)licen|reserved").all()
    assert rows.licence.nunique() >= 4


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(queries.default_tokenizer())
    rows = join_with_input(queries.token_round_trip(spark, sample_dir), sample_dir)
    for row, encoded in zip(rows.itertuples(), tokenizer.encode_batch(list(rows.text))):
        assert row.n_tokens == len(encoded.ids)
        assert row.ids_sha256 == digest(",".join(map(str, encoded.ids)))
        assert row.decoded_sha256 == digest(row.text)


def test_line_dedup_leaves_no_duplicates(spark, sample_dir):
    rows = join_with_input(queries.deduplicated_lines(spark, sample_dir), sample_dir)
    remaining = [line for text in rows.text_new for line in text.split("\n") if line]
    assert (
        len(remaining)
        == len(set(remaining))
        == (rows.n_lines - rows.n_exact - rows.n_near).sum()
    )
    assert rows.n_near.sum() > 0


def test_source_mix_approximates_target_sizes(spark, sample_dir):
    rows = join_with_input(queries.source_mix(spark, sample_dir), sample_dir)
    sources = rows.groupby("source")
    assert sources.target.first().sum() == pytest.approx(rows["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (rows.taken <= 3 * rows["size"]).all()
    assert list(rows["size"]) == [len(text.encode().split()) for text in rows.text]
    sizes = sources["size"].sum().to_dict()
    targets = test_mixing.redistribute_quotas(
        sizes, dict(zip(sizes, cycle([5, 2, 1]))), sum(sizes.values())
    )
    assert sources.target.first().to_dict() == pytest.approx(targets)

    sort_key_expr = "shiftrightunsigned(xxhash64(0, doc_id, xxhash64(text)), 4)"
    sort_keys = dict(
        values(queries.read(spark, sample_dir, "documents"), "doc_id", sort_key_expr)
    )
    for source, source_docs in rows.sort_values(
        "doc_id", key=lambda s: s.map(sort_keys)
    ).groupby("source"):
        full_epochs, budget = divmod(int(targets[source] + 0.5), sizes[source])
        for size, sampled_size in zip(source_docs["size"], source_docs.taken):
            assert sampled_size == size * (full_epochs + (2 * budget >= size))
            budget -= size


def read_documents(data_dir: str) -> list[tuple]:
    docs_pdf = pd.read_parquet(f"{data_dir}/documents.parquet")
    return list(zip(docs_pdf.doc_id, docs_pdf.text))


def test_quality_scores_match_brute_force_compression_scores(spark, sample_dir):
    docs, labels = (
        queries.read(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        docs, labels.where("crc32(string(doc_id)) % 3 != 1")
    )
    expected = {
        n: test_quality.brute_force_score(model, text)
        for n, text in read_documents(sample_dir)
    }
    actual = values(
        queries.compute_quality_scores(spark, sample_dir), "doc_id", "score"
    )
    assert dict(actual) == pytest.approx(expected)


def test_top_inner_products_match_brute_force(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    quantized = (
        [math.floor(64 * float(x)) for x in vector]
        for vector in embeddings_pdf.embedding
    )
    rows = list(zip(embeddings_pdf.vec_id, quantized))
    expected = test_search.brute_force_knn(
        [row for row in rows if row[0] % 20 == 0], rows, 20
    )
    assert values(queries.best_inner_products(spark, sample_dir)) == expected


def run_query_on_texts(query, spark, data_dir: Path, texts: list):
    table(spark, enumerate(texts)).write.parquet(f"{data_dir}/documents.parquet")
    return query(spark, str(data_dir))


def test_near_duplicates_match_brute_force(spark, tmp_path):
    texts = [f"{prose(n % 3, 40)} {prose(n, n % 11)}" for n in range(3, 60)] + [
        None,
        "",
        "A b",
    ]
    result_df = run_query_on_texts(queries.near_duplicates, spark, tmp_path, texts)
    assert values(result_df) == test_minhash.brute_force_jaccard_groups(texts, 3, 85)


def test_line_dedup_matches_brute_force(spark, tmp_path):
    texts = [
        f"{prose(n % 5, n % 9)}\n{prose(n % 4, 6)} {prose(n, n % 3)}" for n in range(60)
    ]
    result_df = run_query_on_texts(queries.deduplicated_lines, spark, tmp_path, texts)
    assert values(
        result_df, *test_lines.RESULT_COLUMNS
    ) == test_lines.brute_force_line_dedup(texts, 1, 5)


def test_licence_score_is_max_dice_over_passages_and_templates(spark, tmp_path):
    texts = [
        "Is released under the MIT licence.",
        "released under the GNU General Public License",
    ]
    texts += [
        "See under the Mozilla Public License 2.0 there",
        "Released under the moon",
    ]
    normalized = [" ".join(licences._tokenize(text)) for text in texts]
    templates = [
        " ".join(licences._tokenize(template)) for _, template in licences.TEMPLATES
    ]
    max_dice = [
        max(test_licences.max_dice_similarity(text, template) for template in templates)
        for text in normalized
    ]
    result_df = run_query_on_texts(queries.licence_notices, spark, tmp_path, texts)
    assert values(result_df, "doc_id", "dice") == list(enumerate([*max_dice[:3], None]))


def test_importance_sample_matches_brute_force(spark, sample_dir):
    target_texts = list(pd.read_parquet(f"{sample_dir}/benchmark.parquet").text)
    expected = test_importance.brute_force_importance(
        read_documents(sample_dir), target_texts, 10, seed=2024
    )
    assert values(queries.importance_sample(spark, sample_dir)) == expected


def test_simhash_clusters_within_hamming_distance_two(spark, sample_dir):
    fingerprints = [
        (n, test_gray_index.brute_force_simhash(text))
        for n, text in read_documents(sample_dir)
    ]
    assert values(queries.simhash_near_duplicates(spark, sample_dir)) == [
        (n, f"{bits % 2**64:016x}", component_id)
        for n, bits, component_id in hamming_groups(fingerprints, 2)
    ]


def write_corpus(spark, data_dir: Path, texts: dict, labels: list) -> str:
    rows = [(n, text, None, None, text and len(text) or 0) for n, text in texts.items()]
    table(spark, rows + rows[:1], DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, labels, LABEL_SCHEMA).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    texts = {n: prose(n) if n % 4 != 3 else junk(n) for n in range(200)}
    high_quality_ids = {n for n in texts if n % 4 != 3}
    labels = [(n, int(n in high_quality_ids)) for n in texts]
    texts |= {300: None, 301: "", 302: texts[0], 303: f"{texts[1]} kalo misa"}
    texts |= {304: f"{texts[2]}\n{prose(304)}", None: prose(305, 30_000)}
    data_dir = write_corpus(spark, tmp_path, texts, labels)

    docs = queries.read(spark, data_dir, "documents").selectExpr(
        "* EXCEPT (source)", "IF(doc_id < 100, 'a', NULL) AS source"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        with_name_collisions = docs.selectExpr(
            "*", "0 predicted", "'x' n_lines", "'x' size", "0 copies"
        )
        docs = materialize(stage(spark, with_name_collisions, data_dir))
        results.append(docs)
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in results[:-1])
    ids = [[n for (n,) in values(df, "doc_id")] for df in results]
    assert set(ids[0]) == high_quality_ids | {302, 303, 304, None}
    assert set(ids[1]) == high_quality_ids | {303, 304, None}
    assert (prose(304), len(prose(304))) in values(results[1], "text", "n_chars")
    assert ids[2] == [None, *sorted(high_quality_ids), 304]
    assert ids[3].count(0) == 3 and ids[4] == ids[3]
    assert results[4].where("NOT round_trips OR n_tokens = 0").isEmpty()


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.dedup_lines, [None, 1, 2, 3, 3]),
        (corpus_pipeline.dedup_documents, [None, 1, 2, 3]),
        (corpus_pipeline.mix_sources, [None, 1, 2, 3, 3, 4]),
        (corpus_pipeline.tokenise, [None, 1, 2, 3, 3, 4]),
    ],
)
def test_downstream_stage_handles_edge_cases_in_isolation(spark, stage, ids):
    texts = [
        (1, None),
        (2, ""),
        *[(3, prose(3))] * 2,
        (4, prose(3)),
        (None, prose(5, 30_000)),
    ]
    docs = table(spark, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA)
    assert values(stage(spark, docs, ""), "doc_id") == list(zip(ids))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).collect()
        == []
    )
