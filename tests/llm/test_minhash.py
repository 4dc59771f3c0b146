"""Tests for MinHash near-duplicate grouping against brute-force pairwise Jaccard similarity."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from nearwake.llm import buckets, minhash
from nearwake.operators import joins
from tests.builders import values
from tests.llm.corpus import make_docs_df, prose, table, with_extra_columns, words


def brute_force_jaccard_groups(
    texts: list[str | None], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        starts = range(max(len(tokens) - shingle_size + 1, 1) if tokens else 0)
        shingle_sets.append({tuple(tokens[i : i + shingle_size]) for i in starts})
    group_ids = list(range(len(shingle_sets)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            a
            and b
            and 100 * (n_shared := len(a & b))
            >= threshold_percent * (len(a) + len(b) - n_shared)
        ):
            low, high = sorted((group_ids[i], group_ids[j]))
            group_ids = [low if g == high else g for g in group_ids]
    return [(i, len(shingle_sets[i]), g, i == g) for i, g in enumerate(group_ids)]


def make_edge_case_corpus() -> list[str | None]:
    rng = random.Random(5)

    def replace_random_words(original: list[str], n_edits: int) -> str:
        positions = set(rng.sample(range(len(original)), n_edits))
        return " ".join(
            "x" if i in positions else word for i, word in enumerate(original)
        )

    chain_words = words("chain", 400)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        replace_random_words(words("crowd", 120), rng.randint(0, 5)) for _ in range(150)
    ]
    texts += [
        f"{prose('passage', 80)} {prose(n, rng.randint(1, 30))}" for n in range(80)
    ]
    texts += [prose("edge", n) for n in (22, 19, 18, 16)] + [
        prose("five", n) for n in (14, 12, 9)
    ]
    texts += [prose("long", 60_000), prose("long", 59_000), prose("long", 30_000)]
    texts += [
        None,
        "",
        "",
        " \t\n",
        "a",
        "A",
        "a b",
        "a\x0bB",
        "a\xa0b",
        "É",
        "é",
        "b " * 50,
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(buckets, "TILE_SIDE", 16)
    texts = make_edge_case_corpus()
    groups = minhash.near_duplicate_groups(
        make_docs_df(spark, texts), width, percent / 100
    )
    assert values(groups) == brute_force_jaccard_groups(texts, width, percent)


def test_large_near_duplicate_group_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    rng = random.Random(7)
    original = words("crowd", 140)
    edits = [dict.fromkeys(rng.sample(range(140), 2 + n % 3), "x") for n in range(800)]
    texts = [
        " ".join(edit.get(i, word) for i, word in enumerate(original))
        for edit in [{}, *edits]
    ]
    pair_counts = []
    original_confirm = minhash._EdgeFinder._confirm

    def spy_confirm(edge_finder, pairs):
        pair_counts.append(pairs.count())
        return original_confirm(edge_finder, pairs)

    monkeypatch.setattr(minhash._EdgeFinder, "_confirm", spy_confirm)
    groups = minhash.near_duplicate_groups(make_docs_df(spark, texts), 3, 0.85)
    assert values(groups) == brute_force_jaccard_groups(texts, 3, 85)
    assert sum(pair_counts) < 25 * len(texts)


def test_skewed_duplicate_groups_use_salted_joins(spark, monkeypatch, written_plans):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 10)
    texts = [prose("copy", 50)] * 40 + [f"{prose('near', 100)} {n}" for n in range(40)]
    texts += [None] * 20
    groups = minhash.near_duplicate_groups(make_docs_df(spark, texts))
    assert values(groups) == brute_force_jaccard_groups(texts, 5, 80)
    for key in ("digest", "bucket", "component", "node2"):
        assert re.search(rf"hashpartitioning\({key}#.*_salt", "".join(written_plans))


def test_connected_components_span_edge_chunks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "EDGES_PER_CHUNK", 8)
    edges = (
        spark.range(13).filter("id != 5").selectExpr("id + 1 AS node1", "id AS node2")
    )
    assert values(minhash._find_components(edges)) == [
        (n, 6 * (n > 5)) for n in range(14)
    ]


def test_signatures_are_unbiased_with_lower_variance_than_standard_minhash():
    def estimate_jaccard(seed: int) -> float:
        hasher = minhash.MinMaxHasher(1, 0.8, 1e-6, seed)
        texts = (f"a{seed} b{seed}", f"b{seed} c{seed}")
        signature_a, signature_b = (
            hasher.signature(hasher.shingle_hashes(t.encode())) for t in texts
        )
        return np.mean(signature_a == signature_b)

    estimates = [estimate_jaccard(seed) for seed in range(500)]
    n_values = minhash.MinMaxHasher(1, 0.8, 1e-6).n_bands * minhash.VALUES_PER_BAND
    assert np.mean(estimates) == pytest.approx(1 / 3, abs=0.005)
    assert np.var(estimates) < 0.7 * (1 / 3) * (2 / 3) / n_values


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text, other_text = prose(1), prose(2)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, other_text),
    ]
    rows += [(8, None), (9, None), (None, prose(3))]
    docs = with_extra_columns(table(spark, rows), "doc", "node", "leader")
    deduped = minhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected = {
        (3, f"{text} more"),
        (3, other_text),
        (8, None),
        (9, None),
        (None, prose(3)),
    }
    actual = values(deduped, "doc_id", "text", "doc")
    assert len(actual) == 5 and set(actual) == {(*row, "mine") for row in expected}


def test_groups_null_ids_and_duplicate_rows(spark):
    rows = [(None, prose(1)), (4, prose(1)), (4, prose(1)), (None, prose(2))]
    assert values(
        minhash.near_duplicate_groups(table(spark, rows)).drop("n_shingles")
    ) == [
        (None, None, True),
        (None, 4, False),
        *[(4, 4, True)] * 2,
    ]


def test_empty_input_returns_no_groups(spark):
    assert minhash.near_duplicate_groups(table(spark, [])).collect() == []
