"""Test that jobs avoid redundant input scans and handle edge cases consistently across passes."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.jobs import archive, maps
from nearwake.jobs.live import WatchedEpisodes
from nearwake.operators import joins
from tests.builders import (
    T0,
    make_df,
    make_moving_line,
    make_report,
    make_reports_df,
    values,
)

WATCHLIST_SCHEMA = "mmsi bigint, request_id bigint"


def make_unstamped_line(mmsi: int, north_m: float = 0) -> str:
    return make_moving_line(T0, mmsi, north_m).removeprefix(str(T0))


# Synthetic data that deliberately includes nulls, a duplicate row and an invalid timestamp.
EDGE_CASE_LINES = [
    ("a.txt", None, "!junk"),
    ("a.txt", 1, make_moving_line(T0, 1)),
    ("a.txt", 2, None),
    ("a.txt", 3, make_unstamped_line(2, 10)),
    ("a.txt", 3, make_unstamped_line(2, 10)),
    ("a.txt", 120_000, make_unstamped_line(1, 500)),
    ("b.txt", 1, make_unstamped_line(2)),
    ("b.txt", 2, make_moving_line(T0 + 60, 3)),
    ("b.txt", 3, f"12{make_unstamped_line(1)}"),
    ("c.txt.tmp", 1, make_moving_line(T0, 1)),
    (None, 1, make_moving_line(T0, 1)),
]


@pytest.fixture
def counted_lines(spark):
    """Return a DataFrame of two log lines and a function that returns its scan count."""
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row() -> bool:
        rows_read.add(1)
        return True

    lines = [("a.txt", mmsi, make_moving_line(T0, mmsi, 10 * mmsi)) for mmsi in (1, 2)]
    lines_df = make_df(spark, lines, schemas.LINE_SCHEMA).filter(
        count_row.asNondeterministic()()
    )
    return lines_df, lambda: rows_read.value / len(lines)


def test_tracks_by_label_computes_log_metrics_in_one_pass(
    spark, counted_lines, tmp_path
):
    lines_df, get_scan_count = counted_lines
    result = maps.tracks_by_batch_label(spark, lines_df, str(tmp_path / "tracks"))
    assert result.figures == {
        "n_lines": 2,
        "n_decoded": 2,
        "decode_rate": 1,
        "n_points": 2,
    }
    assert get_scan_count() == 3


@pytest.mark.parametrize("asked", [(), (1, 1, 2)], ids=["flagged", "named"])
def test_tracks_by_label_numbers_and_timestamps_edge_case_lines(spark, tmp_path, asked):
    lines_df = make_df(spark, EDGE_CASE_LINES, schemas.LINE_SCHEMA)
    output = str(tmp_path / "tracks")
    result = maps.tracks_by_batch_label(
        spark, lines_df, output, *asked, files_per_batch=1
    )
    assert result.figures == {
        "n_lines": 9,
        "n_decoded": 7,
        "decode_rate": 7 / 9,
        "n_points": 6,
    }
    assert values(
        result.rows, "batch_label", "sample_no", "file", "line_no", "mmsi", "rx_s"
    ) == [
        (1, 2, "a.txt", 1, 1, T0),
        (1, 4, "a.txt", 3, 2, T0),
        (1, 5, "a.txt", 3, 2, T0),
        (1, 6, "a.txt", 120_000, 1, T0),
        (1, 7, "b.txt", 1, 2, None),
        (1, 9, "b.txt", 3, 1, None),
    ]


def test_tracks_by_label_reports_zero_counts_for_empty_logs(spark, tmp_path):
    result = maps.tracks_by_batch_label(
        spark, make_df(spark, [], schemas.LINE_SCHEMA), f"{tmp_path}/tracks"
    )
    assert result.figures == {
        "n_lines": 0,
        "n_decoded": 0,
        "decode_rate": None,
        "n_points": 0,
    }


def test_refile_logs_reads_each_timestamped_line_once(
    spark, counted_lines, written_plans, tmp_path
):
    lines_df, get_scan_count = counted_lines
    archive.refile_logs_by_minute(spark, lines_df, str(tmp_path))
    partition_filters = re.findall(
        r"PartitionFilters: .*, ((?:NOT )?fit)#", "".join(written_plans)
    )
    assert partition_filters == ["NOT fit", "fit"]
    assert get_scan_count() == 2


def test_refile_logs_quarantines_and_counts_invalid_lines(spark, tmp_path):
    lines_df = make_df(spark, EDGE_CASE_LINES, schemas.LINE_SCHEMA)
    result = archive.refile_logs_by_minute(spark, lines_df, str(tmp_path))
    assert result.figures == {
        "n_lines": 9,
        "n_written": 4,
        "n_set_aside": 4,
        "n_echoes": 1,
    }
    assert values(result.rows) == [
        (f"{T0}.txt", 1, f"{T0} {make_unstamped_line(1)}"),
        (f"{T0}.txt", 2, f"{T0} {make_unstamped_line(2, 10)}"),
        (f"{T0}.txt", 3, f"{T0} {make_unstamped_line(1, 500)}"),
        (f"{T0 + 60}.txt", 1, f"{T0 + 60} {make_unstamped_line(3)}"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/set_aside")) == [
        ("a.txt", None, "!junk", None, "malformed"),
        ("a.txt", 2, None, T0, "malformed"),
        ("b.txt", 1, make_unstamped_line(2), None, "ok"),
        ("b.txt", 3, f"12{make_unstamped_line(1)}", None, "ok"),
    ]


@pytest.mark.parametrize(
    ("lines", "n_written", "n_set_aside"),
    [([], 0, 0), (EDGE_CASE_LINES[:1], 0, 1), (EDGE_CASE_LINES[1:2], 1, 0)],
    ids=["empty", "all_set_aside", "none_set_aside"],
)
def test_refile_logs_handles_empty_output_or_quarantine(
    spark, tmp_path, lines, n_written, n_set_aside
):
    lines_df = make_df(spark, lines, schemas.LINE_SCHEMA)
    result = archive.refile_logs_by_minute(spark, lines_df, str(tmp_path))
    expected_counts = {
        "n_written": n_written,
        "n_set_aside": n_set_aside,
        "n_echoes": 0,
    }
    assert result.figures == {"n_lines": len(lines), **expected_counts}


def test_watched_episodes_update_computes_minutes_and_vessels_once(
    spark, written_plans, tmp_path
):
    make_df(spark, [(1, 7)], WATCHLIST_SCHEMA).write.parquet(f"{tmp_path}/asked")
    reports_df = make_reports_df(
        spark, [make_report(mmsi, mmsi, T0, 10 * mmsi) for mmsi in (1, 2)]
    )
    store = WatchedEpisodes(spark, f"{tmp_path}/store")
    store.add(reports_df, spark.read.parquet(f"{tmp_path}/asked"))
    plans = "".join(written_plans)
    # Snapshots are scanned twice: once to find the affected minutes, then to read positions.
    assert len(re.findall(r"Location: .*/snapshots/", plans)) == 2
    assert len(re.findall(r"Location: .*/asked", plans)) == 1
    assert len(re.findall(r"PartitionFilters: .*is_watched", plans)) == 1
    assert values(store.read(), "mmsi", "other_mmsi", "request_id") == [(1, 2, 7)]


@pytest.mark.parametrize(
    "broadcast_rows", [joins.MAX_BROADCAST_ROWS, 0], ids=["few", "many"]
)
def test_watched_episodes_handles_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    watchlist_df = make_df(
        spark, [(1, 7), (1, 8), (2, None), (None, 9), (4, 9)], WATCHLIST_SCHEMA
    )
    nearby_reports = [make_report(mmsi, mmsi, T0, 60 * mmsi) for mmsi in (1, 2, 2, 3)]
    invalid_reports = [make_report(4, 4, None, 70), make_report(5, None, T0, 80)]
    store = WatchedEpisodes(spark, str(tmp_path))
    store.add(make_reports_df(spark, nearby_reports + invalid_reports), watchlist_df)
    store.add(make_reports_df(spark, []), watchlist_df)
    assert values(store.read(), "mmsi", "other_mmsi", "n_minutes", "request_id") == [
        (1, 2, 1, 7),
        (1, 2, 1, 8),
        (2, 1, 1, None),
        (2, 3, 1, None),
    ]


def test_empty_watchlist_yields_no_episodes(spark, tmp_path):
    reports_df = make_reports_df(
        spark, [make_report(mmsi, mmsi, T0, 10 * mmsi) for mmsi in (1, 2)]
    )
    store = WatchedEpisodes(spark, str(tmp_path))
    store.add(reports_df, make_df(spark, [], WATCHLIST_SCHEMA))
    assert store.read().isEmpty()
