"""Skew-aware operators return the same results as their standard equivalents."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nearwake.operators import components, joins, ordered
from tests.builders import make_df, values

WINDOW_FUNCTION_CASES = {
    "lag(struct(v)) OVER w": ordered.lag_value("struct(v)"),
    "lead(struct(v)) OVER w": ordered.lead_value("struct(v)"),
    "last(v, true) OVER w": ordered.last_non_null("v"),
    "coalesce(sum(v) OVER w, 0)": ordered.running_sum("v"),
    "sum(v) OVER (PARTITION BY k)": ordered.total("v"),
    "max(v) OVER earlier": ordered.preceding_max("v"),
}
WINDOW_SPECS = (
    "w AS (PARTITION BY k ORDER BY t), "
    "earlier AS (PARTITION BY k ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
SEQUENCES = st.lists(
    st.tuples(
        st.integers(0, 2),
        st.integers(-60, 60),
        st.none() | st.none() | st.integers(-9, 9),
    ),
    min_size=30,
    unique_by=lambda row: row[:2],
)


@given(SEQUENCES)
def test_block_and_range_windows_match_native_windows(spark, sequences):
    df = make_df(spark, sequences, "k int, t bigint, v bigint").selectExpr(
        "*", "t DIV 7 AS block"
    )
    native_df = spark.sql(
        f"SELECT *, {', '.join(WINDOW_FUNCTION_CASES)} FROM {{rows}} WINDOW {WINDOW_SPECS}",
        rows=df,
    )
    columns = {
        f"c{n}": window_fn for n, window_fn in enumerate(WINDOW_FUNCTION_CASES.values())
    }
    expected = values(native_df)
    assert (
        values(ordered.window_over_blocks(df, ["k"], "block", ["t"], **columns))
        == expected
    )
    assert values(ordered.window_over_ranges(df, ["k"], ["t"], **columns)) == expected


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(5000).selectExpr("id * 7919 % 5000 AS t")
    numbered_df = ordered.window_over_ranges(df, [], ["t"], n=ordered.running_sum("1"))
    assert values(numbered_df) == [(t, t + 1) for t in range(5000)]


@pytest.fixture
def skewed(spark):
    return spark.range(900).selectExpr(
        "IF(id % 3 = 0, 1, nullif(id % 50, 7)) AS k", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [(1, 10), (1, 11), (2, 20), (None, 0), (99, 0)], "k int, v int"
    )
    joined_df = joins.SaltedTable(skewed, ["k"], ["id"], rows_per_slice=20).join(
        lookup_df, how
    )
    assert values(joined_df) == values(skewed.join(lookup_df, "k", how))


def test_salting_with_precomputed_counts_does_not_scan_input(spark, skewed, plan):
    counts_df = make_df(spark, [(1, 300), (2, 12)], "k int, count bigint")
    lookup_df = make_df(spark, [(1, 10), (2, 20), (3, 30)], "k int, v int")
    unreadable_df = skewed.filter("assert_true(id < 0) IS NULL")
    assert "_salt" in plan(
        joins.SaltedTable(unreadable_df, ["k"], ["id"], 20, counts_df).join(lookup_df)
    )
    joined_df = joins.SaltedTable(skewed, ["k"], ["id"], 20, counts_df).join(lookup_df)
    assert values(joined_df) == values(skewed.join(lookup_df, "k"))


def test_large_lookup_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(4000).selectExpr("1L AS k", "id")
    joined_df = joins.join_lookup(df, session.range(11).toDF("k"), ["k"], ["id"])
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(n for _, n in values(partition_counts_df)) < 1000


@pytest.mark.parametrize(
    "value", ["s", "binary(s)", "struct(s)", "array(s)", "map(1, struct(s))"]
)
def test_lookup_with_large_values_is_not_broadcast(cluster, monkeypatch, plan, value):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 1000)
    for length, is_broadcast in (10, True), (1000, False):
        strings_df = cluster.range(3).selectExpr("id", f"repeat('x', {length}) AS s")
        lookup_df = strings_df.selectExpr("id", f"IF(id > 0, {value}, NULL) AS value")
        joined_df = joins.join_lookup(cluster.range(5), lookup_df, ["id"], ["id"])
        assert ("Broadcast" in plan(joined_df)) == is_broadcast


def test_lookup_is_computed_once(spark, skewed):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda key: call_count.add(1) or key, "bigint")
    lookup_df = spark.range(0, 5, numPartitions=1).select(counting_udf("id").alias("k"))
    assert joins.join_lookup(skewed, lookup_df, ["k"], ["id"]).count() > 0
    assert call_count.value == 5


@pytest.mark.parametrize("chunk_size", [0, 60, 10_000])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, monkeypatch, chunk_size
):
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", chunk_size)
    rng = random.Random(3)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [(0, a, b) for a, b in zip(chain, chain[1:], strict=False)]
    edges += [(0, 2**62, leaf) for leaf in range(1000, 1300)] * 2
    edges += [(0, 700, 700), (1, 5, 4), (1, 1000, 4), (1, 7, 8)]
    rng.shuffle(edges)
    expected = [(0, node, -500) for node in chain] + [(0, 700, 700)]
    expected += [(0, node, 1000) for node in (*range(1000, 1300), 2**62)]
    expected += [(1, 4, 4), (1, 5, 4), (1, 1000, 4), (1, 7, 7), (1, 8, 7)]
    edges_df = make_df(spark, edges, "g bigint, x bigint, y bigint")
    components_df = components.connected_components(
        edges_df, "x", "y", ["g"], in_chunks=chunk_size > 0
    )
    assert values(components_df) == sorted(expected)
