"""Tests for the compression-based quality classifier, including accuracy on held-out texts."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from nearwake.llm import quality
from tests.llm.corpus import (
    collect_column,
    make_docs_df,
    prose,
    table,
    with_extra_columns,
    words,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, n: int = 100) -> str:
    # Synthetic, deliberately corrupted text.
    return ["!! ", " | ", "### "][seed % 3].join(words(seed, n))


@pytest.fixture(scope="module")
def examples(spark):
    texts = [prose(n) if n % 4 else junk(n) for n in range(400)]
    return make_docs_df(spark, texts), table(
        spark, [(n, int(n % 4 > 0)) for n in range(400)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit_quality_model(*examples)


def test_held_out_predictions_are_correct_and_calibrated(spark, model):
    labels = [int(n % 4 > 0) for n in range(200)]
    texts = [
        (prose if is_good else junk)(1000 + n, 30 + 5 * n)
        for n, is_good in enumerate(labels)
    ]
    scored = quality.score_quality(make_docs_df(spark, texts), model)
    assert collect_column(scored, "predicted") == labels
    assert np.mean(collect_column(scored, "score")) == pytest.approx(0.75, abs=0.03)


def brute_force_score(model: quality.CompressionModel, text: str) -> float:
    """Compute the reference score by compressing each block separately with a new compressor."""
    encoded = text.encode()
    offsets = (
        np.linspace(0, len(encoded), math.ceil(len(encoded) / 2048) + 1)
        .round(6)
        .astype(int)
    )
    sizes = [
        sum(
            len(make_compressor(dictionary).compress(encoded[start:end]))
            for start, end in pairwise(offsets)
        )
        for dictionary in (model.bad, model.good)
    ]
    margin = (sizes[0] - sizes[1] + 64 * model.typical) / (len(encoded) + 64)
    return 1 / (1 + math.exp(-model.slope * margin - model.intercept)) if encoded else 0


def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(3, zstd_dict, write_dict_id=False)


def test_scores_match_brute_force(spark, model):
    texts = ["", *(f"{prose(n, 40 * n)} {junk(n, 30 * (20 - n))}" for n in range(20))]
    scores = collect_column(
        quality.score_quality(make_docs_df(spark, texts), model), "score"
    )
    assert scores == pytest.approx([brute_force_score(model, text) for text in texts])
    assert any(0.05 < score < 0.95 for score in scores)


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 0.1, 50_000)
    is_good = rng.random(50_000) < 1 / (1 + np.exp(-20 * margins - 1))
    fitted = quality._fit_platt_scaling(margins, is_good, np.ones(50_000))
    assert fitted == pytest.approx((20, 1), rel=0.05)


def test_oversized_example_does_not_displace_other_examples(spark, examples, model):
    docs, labels = examples
    (first_sampled_id,) = spark.range(1000, 9000).orderBy(F.xxhash64("id")).first()
    docs = docs.union(table(spark, [(first_sampled_id, "long " * 799_000)]))
    labels = labels.union(table(spark, [(first_sampled_id, 1)], LABEL_SCHEMA))
    refitted = quality.fit_quality_model(docs, labels)
    assert (refitted.good, refitted.bad) == (model.good, model.bad)


def test_scores_long_texts_without_truncation(spark, model):
    texts = [prose(1, 200_000), f"{prose(1, 20_000)} {junk(1, 180_000)}"]
    assert collect_column(
        quality.score_quality(make_docs_df(spark, texts), model), "predicted"
    ) == [1, 0]


def test_handles_edge_cases_and_column_collisions(spark, model):
    rows = [(1, None), (2, ""), (3, prose(-1)), (3, prose(-1)), (None, prose(-1))]
    scored = quality.score_quality(
        with_extra_columns(table(spark, rows), "score", "label"), model
    )
    scores = collect_column(scored, "score")
    assert scores[:2] == [0, 0] and scores[2] == scores[3] == scores[4] > 0.5
    assert collect_column(scored, "label") == ["mine"] * 5
    assert quality.score_quality(table(spark, []), model).collect() == []


def test_fit_ignores_duplicates_nulls_and_conflicting_labels(spark, examples, model):
    docs, labels = examples
    extra_docs = table(
        spark, [(500, junk(1)), (501, junk(2)), (502, None), (None, junk(3))]
    )
    extra_labels = table(
        spark, [(500, 0), (500, 1), (501, None), (502, 7), (None, 1)], LABEL_SCHEMA
    )
    docs = with_extra_columns(
        docs.union(docs).union(extra_docs), "label", "draw", "quality"
    )
    assert (
        quality.fit_quality_model(docs, labels.union(labels).union(extra_labels))
        == model
    )


def test_dictionaries_exclude_lines_shared_by_both_classes():
    good, bad = (
        [f"OUR COOKIES\n{make_text(n)}".encode() for n in range(50)]
        for make_text in (prose, junk)
    )
    assert not any(
        b"COOKIES" in dictionary
        for dictionary in quality._train_class_dictionaries(good, bad)
    )


def test_sample_respects_row_and_size_limits(examples):
    docs, labels = examples
    labels = labels.withColumnRenamed("quality", "label")
    assert len(quality._sample_examples(docs, labels, 7, 10**6)) == 14
    assert (
        6000
        < sum(
            len(row.text) for row in quality._sample_examples(docs, labels, 400, 5000)
        )
        <= 10_000
    )


@pytest.mark.parametrize(("labels", "score"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    docs = make_docs_df(spark, [prose(1), junk(1)])
    model = quality.fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
    assert collect_column(quality.score_quality(docs, model), "score") == pytest.approx(
        [score] * 2
    )


def test_fit_succeeds_with_two_tiny_examples(spark):
    docs = make_docs_df(spark, ["a", "#"])
    model = quality.fit_quality_model(
        docs, table(spark, [(0, 1), (1, 0)], LABEL_SCHEMA)
    )
    assert all(0 < score < 1 for score in model.scores([b"a", b"#"]))


def test_dictionary_falls_back_to_raw_content_for_nearly_empty_examples():
    texts = [b"q"] * 7 + [b"word " * 409]
    assert quality._train_dictionary(texts) == b"".join(texts)
