"""Vessel and time range lookups scan and shuffle only the data they need."""

from __future__ import annotations

import re

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearwake import schemas
from nearwake.jobs import archive, detection, maps
from nearwake.operators import arrival, bounds, inspection, reports
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.outline import LineMetadata
from nearwake.plans.catalog import QUERIES
from nearwake.sources import logs
from nearwake.workspace import ScratchSpace
from tests.builders import (
    T0,
    list_data_files,
    make_df,
    make_moving_line,
    make_report,
    make_reports_df,
    values,
)
from tests.comparing import shuffled_columns


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(-2000, 2000), st.integers(0, 9)), min_size=40))
def test_covering_ranges_include_inputs_and_preserve_widest_gaps(ranges):
    requested = sorted(
        {start + n for start, length in ranges for n in range(length + 1)}
    )
    covering = CoveringRanges((start, start + length) for start, length in ranges)
    covered = {n for first, last in covering.ranges for n in range(first, last + 1)}
    gaps = sorted((b - a - 1 for a, b in zip(requested, requested[1:])), reverse=True)
    assert covered >= set(requested) and len(covering.ranges) <= bounds.MAX_RANGES
    assert len(covered) == len(requested) + sum(gaps[bounds.MAX_RANGES - 1 :])


def test_key_prefilter_stays_selective_for_large_key_sets(spark):
    keys_df = spark.range(100_000, 400_000, 100)
    filtered_df = spark.range(500_000).filter(bounds.build_key_prefilter(keys_df, "id"))
    n_rows, n_keys = filtered_df.selectExpr(
        "count(*)", "count_if(id % 100 = 0)"
    ).first()
    assert n_keys == 3000 and n_rows < 20_000
    assert bounds.build_key_prefilter(keys_df.limit(0), "id") is None


def test_request_time_and_mmsi_filters_are_pushed_down(cluster, awkward_dir, plan):
    plan_text = plan(QUERIES["slice_around_batch"](cluster, awkward_dir))
    (pushed_filters,) = re.findall(
        r"position_reports.*PushedFilters: (.*), ReadSchema", plan_text
    )
    assert (
        f"GreaterThanOrEqual(rx_s,{T0 + 10**6 - 3600})" in pushed_filters
        and "In(mmsi" in pushed_filters
    )
    assert "Generate" not in plan_text


@pytest.fixture
def indexed_store(spark, tmp_path, monkeypatch):
    """Write a store with small row groups: 400 vessels, 3 days, 50 messages per vessel per day."""
    monkeypatch.setattr(logs, "INDEXED_GROUP_BYTES", 20_000)
    timestamp_expr = f"{T0} + id DIV 20000 * 86400 + id DIV 400 % 50 AS rx_s"
    df = spark.range(60_000).selectExpr(
        "id AS line_no", "id % 400 * 2 AS mmsi", timestamp_expr
    )
    messages_df = df.unionByName(
        make_df(spark, [], schemas.MESSAGE_SCHEMA), allowMissingColumns=True
    )
    logs.write_decoded(messages_df, str(tmp_path / "store"), "indexed")
    return tmp_path / "store"


def test_request_prunes_day_partitions_and_row_groups(spark, indexed_store, tmp_path):
    day_partition = f"day_s={T0 + 86400}"
    row_groups = duckdb.sql(f"""
        SELECT 246 BETWEEN stats_min::INT AND stats_max::INT, bloom_filter_offset > 0
        FROM parquet_metadata('{indexed_store}/{day_partition}/*.parquet') WHERE path_in_schema = 'mmsi'
    """).fetchall()
    in_stats_range, has_bloom_filter = zip(*row_groups)
    assert len(row_groups) > 10 and sum(in_stats_range) <= 2 and all(has_bloom_filter)

    for path in list_data_files(indexed_store):
        if not path.startswith(day_partition):
            (indexed_store / path).write_text("damaged on purpose")
    request_df = inspection.create_single_request(spark, 246, 247, T0 + 86400 + 3600)
    result = archive.requested_messages(
        spark, str(indexed_store), request_df, str(tmp_path / "out")
    )
    assert values(result.rows, "mmsi", "rx_s") == [
        (246, T0 + 86400 + n) for n in range(50)
    ]


@pytest.fixture
def hourly_logs(spark):
    no_timestamp_line = make_moving_line(T0, 1).removeprefix(str(T0))
    files = (
        (f"{n:02}.txt", [make_moving_line(T0 + 3600 * n, 2), no_timestamp_line])
        for n in range(24)
    )
    rows = [(file, n, line) for file, lines in files for n, line in enumerate(lines, 1)]
    return make_df(spark, rows, schemas.LINE_SCHEMA)


def test_raw_line_text_is_not_shuffled(spark, hourly_logs, tmp_path, written_plans):
    output_path = str(tmp_path / "tracks")
    tracks = maps.vessel_tracks(
        spark, hourly_logs, output_path, mmsi1=1, batch_end_s=T0 + 7200
    )
    assert values(tracks.rows, "point_no", "rx_s") == [(1, T0 + 3600), (2, T0 + 7200)]
    assert {"own_s"} == {"own_s", "own_stamp", "line", "payload"} & shuffled_columns(
        *written_plans
    )


def test_only_blocks_in_requested_time_range_are_timestamped(hourly_logs):
    with ScratchSpace() as scratch:
        timestamped_df = LineMetadata(hourly_logs, "mmsi = 1", scratch).timed(
            CoveringRanges([(T0 + 3000, T0 + 4000)])
        )
        assert values(timestamped_df, "mmsi", "rx_s") == [
            (None, T0 + 3600),
            (1, T0 + 3600),
        ]


@pytest.mark.parametrize(
    ("line_nos", "max_files", "is_packed"),
    [((-5, 2**40), 9, True), ((-(2**62), 2**62), 9, False), ((1, 2), 3, False)],
)
def test_arrival_key_does_not_change_selected_snapshots(
    spark, monkeypatch, line_nos, max_files, is_packed
):
    monkeypatch.setattr(arrival, "MAX_FILES", max_files)
    monkeypatch.setattr(arrival, "_MAX_FILES_IN_A_PLAN", 4)
    line_keys = [
        (file, n) for file in ("a", "ab", "b", "\uffff", "🚢") for n in line_nos
    ]
    rows = [
        make_report(n, mmsi, T0, rank, file=file)
        for rank, (file, n) in enumerate(line_keys)
        for mmsi in range(rank + 1)
    ]
    reports_df = make_reports_df(spark, reversed(rows))
    keyed_df = arrival.with_arrival_key(reports_df)
    assert ("_arrival" in keyed_df.columns) == is_packed
    assert values(reports.snapshot_per_minute(keyed_df)) == values(
        reports.snapshot_per_minute(reports_df)
    )


def test_bucketed_snapshots_join_without_shuffle(
    spark, cluster, tmp_path, written_plans
):
    snapshot_dirs = [str(tmp_path / name) for name in ("it's one", "other")]
    for snapshot_dir, north_m in zip(snapshot_dirs, (0, 9000)):
        rows = [
            make_report(n, n % 2, T0 + 30 * n, north_m * (n == 5)) for n in range(40)
        ]
        detection.minute_snapshots(
            spark, make_reports_df(spark, rows), snapshot_dir, buckets=3
        )
    assert (
        len(list_data_files(snapshot_dirs[0])) == 3 and spark.catalog.listTables() == []
    )
    disagreements_df = detection.feed_disagreements(
        cluster, *snapshot_dirs, str(tmp_path / "out")
    ).rows
    assert values(disagreements_df, "minute_s", "mmsi") == [(T0 + 120, 1)]
    assert "SortMergeJoin" in written_plans[-1] and "Exchange" not in written_plans[-1]
