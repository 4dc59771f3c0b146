"""Tests for source mixing against iterative quota redistribution and a full sort of each source."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from nearwake.llm import mixing
from nearwake.llm.columns import word_count
from tests.builders import values
from tests.llm.corpus import (
    collect_column,
    make_docs_df,
    uses_python_udf,
    table,
    with_extra_columns,
)

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHT_SCHEMA = "source string, weight double"


def redistribute_quotas(sizes: dict, weights: dict, total_budget: float) -> dict:
    capped = {}
    while uncapped := {s: w for s, w in weights.items() if s not in capped}:
        quota_per_weight = (total_budget - sum(capped.values())) / sum(
            uncapped.values()
        )
        quotas = {s: quota_per_weight * w for s, w in uncapped.items()}
        newly_capped = {s: 3 * sizes[s] for s in uncapped if quotas[s] > 3 * sizes[s]}
        if not newly_capped:
            return capped | quotas
        capped |= newly_capped
    return capped


@pytest.mark.parametrize("share", [1, 0.2])
def test_mix_selects_sorted_prefix_closest_to_each_source_quota(spark, share):
    rng = random.Random(8)
    sources = ["", "Z", "a", "b", "é", "￿", "🙂", None]
    doc_sources = rng.choices(sources, [1, 4, 60, 7, 10, 10, 2, 6], k=6000)
    input_rows = [
        (n, source, int(rng.paretovariate(1.2) * 9))
        for n, source in enumerate(doc_sources)
    ]
    docs = table(spark, input_rows, DOC_SIZE_SCHEMA)
    mixed = mixing.mix_sources(docs, mixing.cyclic_weights(docs, [5, 2, 1]), share)
    rows = mixed.selectExpr(
        "*", "shiftrightunsigned(xxhash64(0, doc_id), 4) AS draw"
    ).collect()

    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    targets = redistribute_quotas(
        sizes, dict(zip(sources, [5, 2, 1] * 3)), share * sizes.total()
    )
    assert (
        len(rows) == 6000 and 0 < sum(targets[s] == 3 * sizes[s] for s in sources) < 8
    )
    for source in sources:
        full_epochs, budget = divmod(int(targets[source] + 0.5), sizes[source])
        for row in sorted(
            (row for row in rows if row.source == source), key=lambda r: r.draw
        ):
            assert row.copies == full_epochs + (2 * budget >= row.size)
            assert (
                row.source_size == sizes[source]
                and abs(row.target - targets[source]) < 1e-6
            )
            budget -= row.size


def test_handles_edge_cases_and_column_collisions(spark, capsys):
    rows = [(1, "a", 4), (1, "a", 4), (2, "a", None), (None, None, 2), (3, "empty", 0)]
    docs = table(spark, [*rows, (4, "unlisted", 90)], DOC_SIZE_SCHEMA)
    weights = table(
        spark,
        [("a", 1), ("a", 2), (None, 1), ("empty", 1), ("absent", 9)],
        WEIGHT_SCHEMA,
    )
    mixed = mixing.mix_sources(
        with_extra_columns(docs, "draw", "plan", "copies"), weights
    )
    assert values(
        mixed, "doc_id", "source_size", "target", "copies", "draw || plan"
    ) == [
        (None, 2, 6, 3, "minemine"),
        *[(1, 8, 24, 3, "minemine")] * 2,
        (2, 8, 24, 3, "minemine"),
        (3, 0, 0, 0, "minemine"),
        (4, 90, 0, 0, "minemine"),
    ]
    exploded = mixing.explode_copies(mixed)
    assert values(exploded.groupBy("copy_no").count()) == [(1, 4), (2, 4), (3, 4)]
    assert not uses_python_udf(mixed, capsys)


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], DOC_SIZE_SCHEMA)
    assert mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1])).collect() == []


def test_word_count_splits_on_ascii_whitespace_only(spark):
    docs = make_docs_df(spark, [None, "", " \n", "a\x0bb\xa0c d", "x " * 500_000])
    assert collect_column(docs.withColumn("n", word_count()), "n") == [
        0,
        0,
        0,
        3,
        500_000,
    ]
