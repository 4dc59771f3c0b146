"""Test that skewed buckets and groups are spread across tasks, even without AQE skew joins."""

from __future__ import annotations

import pytest

from nearwake.llm import buckets, groups
from nearwake.operators import joins
from nearwake.workspace import ScratchSpace
from tests.builders import values

N_ROWS = 6000


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)


def max_partition_rows(df) -> int:
    partition_counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(n for _, n in values(partition_counts))


def test_skewed_bucket_is_spread_across_partitions_without_losing_members(cluster):
    bucket_expr = "CASE WHEN id % 2 = 0 THEN -1 WHEN id < 100 THEN -2 - id ELSE id DIV 4 END AS bucket"
    with ScratchSpace() as scratch:
        non_singletons = buckets.drop_singleton_buckets(
            cluster.range(N_ROWS).selectExpr("id", bucket_expr), scratch
        )
        assert values(non_singletons, "id", "n_members") == [
            (n, 2 if n % 2 else N_ROWS // 2)
            for n in range(N_ROWS)
            if n % 2 == 0 or n >= 100
        ]
        assert max_partition_rows(non_singletons) < N_ROWS / 4


def test_skewed_group_is_relabelled_across_partitions(cluster):
    nodes = cluster.range(N_ROWS).selectExpr(
        "id AS node", "IF(id % 2 = 0, 2, id) AS component"
    )
    merges = cluster.range(1, 4).selectExpr("id AS node", "1L AS component")
    merged = groups.merge_groups(nodes, merges)
    assert values(merged, "node", "component") == [
        (n, n if n % 2 and n > 3 else 1) for n in range(N_ROWS)
    ]
    assert max_partition_rows(merged) < N_ROWS / 4
