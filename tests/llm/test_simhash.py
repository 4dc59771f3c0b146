"""Tests for SimHash fingerprinting and clustering against brute-force implementations."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from nearwake import workspace
from nearwake.llm import buckets, simhash
from nearwake.llm.columns import document_key
from tests.builders import values
from tests.llm.corpus import (
    collect_column,
    make_clustered_fingerprints,
    hamming_groups,
    make_docs_df,
    prose,
    uses_python_udf,
    signed,
    table,
    with_extra_columns,
)

FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"
SPARK_HASH_SEED = 42


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def brute_force(text: str | None) -> int:
    bit_weights = np.zeros(64, int)
    for word in set((text or "").lower().encode().split()):
        word_hash = np.uint64(xxhash.xxh64_intdigest(word, SPARK_HASH_SEED))
        bit_weights += np.where(
            word_hash >> np.arange(64, dtype="u8") & 1, 1, -1
        ) * min(len(word), 8)
    return signed(sum(2**bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_brute_force(spark):
    texts = [prose(n, n) for n in range(40)] + [None, " \n", "ab cd", "AB\tCD", "É🙂 x"]
    texts += [prose(1, 30_000), "spam " * 40_000, "x" * 300_000]
    actual = collect_column(simhash.simhash(make_docs_df(spark, texts)), "fingerprint")
    assert actual == list(map(brute_force, texts))


def test_small_edits_flip_few_bits(spark):
    texts = [prose(1, 2000), f"{prose(1, 1995)} other end", prose(2, 2000)]
    original, edited, unrelated = collect_column(
        simhash.simhash(make_docs_df(spark, texts)), "fingerprint"
    )
    assert (
        hamming_distance(original, edited) <= 6
        and hamming_distance(original, unrelated) >= 20
    )


@pytest.mark.parametrize(
    ("radius", "leading_blocks"), [(3, 3), (7, None), (0, 1), (9, 2)]
)
def test_clusters_match_brute_force(spark, monkeypatch, radius, leading_blocks):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    monkeypatch.setattr(simhash, "CROWDED_BUCKET_SIZE", 10)
    rows = [
        *enumerate(make_clustered_fingerprints(500, 2 * radius + 2), -9),
        (999, None),
        (None, 0),
        (None, 2**40 - 1),
    ]
    fingerprints = with_extra_columns(
        table(spark, rows, FINGERPRINT_SCHEMA), "node", "component_id", "bucket"
    )
    result_df = simhash.cluster_fingerprints(fingerprints, radius, leading_blocks)
    assert values(result_df) == hamming_groups(rows, radius)


def test_comparisons_scale_at_most_linearly_with_cluster_size(spark, monkeypatch):
    comparison_counts = []

    def join_and_count(left, right):
        pairs = buckets.join_in_tiles(left, right)
        comparison_counts.append(right.count() + pairs.count())
        return pairs

    monkeypatch.setattr(simhash, "join_in_tiles", join_and_count)
    fingerprints = list(
        dict.fromkeys(
            make_clustered_fingerprints(20_000, 6, range(0, 64, 2), n_centres=1)
        )
    )
    for size in (1500, 7500):
        clusters = simhash.cluster_fingerprints(
            table(spark, enumerate(fingerprints[:size]), FINGERPRINT_SCHEMA), 7, 2
        )
        assert values(clusters.groupBy("component_id").count()) == [(0, size)]
    assert comparison_counts[1] <= 5 * comparison_counts[0]


def test_leading_block_count_grows_with_corpus_size():
    assert [simhash.choose_leading_blocks(10**n, 8) for n in (0, 3, 5, 7, 9)] == [
        1,
        1,
        2,
        3,
        5,
    ]


def make_near_duplicate_texts() -> list[str]:
    """Return synthetic texts, each followed by a copy with a word 5-gram Jaccard similarity of 0.81."""
    texts = []
    for seed in range(100):
        edited_words = prose(seed, 200).split()
        edited_words[20::50] = prose(f"edits {seed}", 4).split()
        texts += [prose(seed, 200), " ".join(edited_words)]
    return texts


def test_clusters_near_duplicates_but_not_unrelated_texts(spark):
    fingerprints = workspace.materialize(
        simhash.simhash(make_docs_df(spark, make_near_duplicate_texts()))
    )
    component_ids = collect_column(
        simhash.cluster_fingerprints(fingerprints), "component_id"
    )
    assert component_ids[::2] == list(range(0, 200, 2))
    assert (
        sum(
            original == edited
            for original, edited in zip(component_ids[::2], component_ids[1::2])
        )
        >= 90
    )


def test_handles_edge_cases_and_column_name_collisions(spark):
    rows = [(None, "a"), (1, "a b"), (1, "a b"), (2, None), (2, None)]
    docs = with_extra_columns(table(spark, rows), "words", "key0", "fingerprint")
    fingerprints = simhash.simhash(docs, ["doc_id", "fingerprint", "words"])
    assert values(fingerprints) == [
        (doc_id, "mine", brute_force(text)) for doc_id, text in rows
    ]
    assert (
        simhash.cluster_fingerprints(simhash.simhash(table(spark, []))).collect() == []
    )


def test_edit_sensitivity_is_computed_without_python_udfs(spark, monkeypatch, capsys):
    original_keep = workspace.ScratchSpace.keep

    def keep_with_udf_check(scratch, df):
        assert not uses_python_udf(df, capsys)
        return original_keep(scratch, df)

    monkeypatch.setattr(workspace.ScratchSpace, "keep", keep_with_udf_check)
    docs = with_extra_columns(
        make_docs_df(spark, ["one two", None, "Two one"]), "doc", "next", "n_chars"
    )
    keyed_df = docs.filter("doc_id = 0").withColumns(
        {"doc": document_key(), "next": document_key()}
    )
    result_df = simhash.measure_edit_sensitivity(
        docs, keyed_df.selectExpr("doc", "next", "'one' AS text")
    )
    flipped_bits = hamming_distance(brute_force("one two"), brute_force("one"))
    assert values(
        result_df, "doc_id", "n_chars", "near_edited", "near_next", "component_id"
    ) == [
        (0, 7, 1 - flipped_bits / 64, 1, 0),
        (1, 0, None, None, 1),
        (2, 7, None, None, 0),
    ]
