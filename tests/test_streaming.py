"""Streams match batch results regardless of micro-batch boundaries, arrival order or restarts."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from nearwake import schemas
from nearwake.jobs.live import LiveEncounters, WatchedEpisodes
from nearwake.operators import encounters as pairing
from nearwake.sources.store import PartitionedTable
from nearwake.streaming import encounters, reports, silence, traffic
from tests.builders import (
    T0,
    make_df,
    make_moving_line,
    make_report,
    make_reports_df,
    values,
    write_logs,
)

TABLE_BY_JOB = {
    reports.stream_ingest: reports.ingested_reports,
    reports.stream_distinct_broadcasts: reports.distinct_broadcasts,
    reports.stream_latest_positions: reports.latest_positions,
    encounters.stream_encounters: LiveEncounters,
    encounters.stream_watched_encounters: WatchedEpisodes,
    traffic.stream_region_traffic: traffic.region_traffic,
    silence.stream_silence_alerts: silence.silence_alerts,
}


class StreamHarness:
    """Manage a streaming job's directories and restart the job for each input batch."""

    def __init__(self, spark, base_dir, job, **options):
        self.inbox, self.output, self.checkpoint = (
            base_dir / name for name in ("in", "out", "checkpoint")
        )
        self._spark = spark
        self._job = job
        self._options = options

    def run(self):
        paths = map(str, (self.inbox, self.output, self.checkpoint))
        self._job(self._spark, *paths, **self._options).awaitTermination()

    def deliver(self, *rows):
        make_reports_df(self._spark, rows).write.mode("append").parquet(str(self.inbox))
        self.run()

    def table(self):
        return TABLE_BY_JOB[self._job](self._spark, str(self.output)).read()


def test_text_logs_are_ingested_in_micro_batches(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, reports.stream_ingest, files_per_step=2)
    no_timestamp_line = make_moving_line(T0, 2).removeprefix(str(T0))
    files = {
        "a [1].txt": ["junk", make_moving_line(T0, 1)],
        "b.txt": [no_timestamp_line],
        "c.txt": [],
    }
    write_logs(stream.inbox, files | {"d.txt.tmp": [make_moving_line(T0, 9)]})
    stream.run()
    write_logs(
        stream.inbox, {"0.txt": [make_moving_line(T0 + 1, 3), no_timestamp_line]}
    )
    stream.run()
    assert values(stream.table(), "file", "line_no", "mmsi", "rx_s") == [
        ("0.txt", 1, 3, T0 + 1),
        ("0.txt", 2, 2, T0 + 1),
        ("a [1].txt", 2, 1, T0),
        ("b.txt", 1, 2, None),
    ]


def test_silence_alert_is_raised_closed_and_retracted(spark, tmp_path, monkeypatch):
    stream = StreamHarness(spark, tmp_path, silence.stream_silence_alerts)

    def read_alerts():
        return values(stream.table(), "mmsi", f"last_s - {T0}", f"resumed_s - {T0}")

    stream.deliver(make_report(1, 1, T0 - 300), make_report(2, 2, T0 + 301, sog=0))
    assert read_alerts() == [(1, -300, None)]
    stream.deliver(make_report(3, 1, T0 + 700), make_report(4, 1, T0 + 3 * 86400))
    assert read_alerts() == [(1, -300, 700), (1, 700, 3 * 86400)]

    original_replace = PartitionedTable.replace

    def clear_partitions_and_fail(table, rows, partitions):
        original_replace(table, rows.limit(0), partitions)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(PartitionedTable, "replace", clear_partitions_and_fail)
        stream.deliver(make_report(5, 1, T0 + 200))
    stream.run()
    assert read_alerts() == [(1, 700, 3 * 86400)]


def test_late_data_merges_two_episodes_across_midnight(spark, tmp_path):
    requests_df = make_df(
        spark, [(7, 1, None, None), (8, 2, 1, T0)], schemas.TRACK_REQUEST_SCHEMA
    )
    stream = StreamHarness(
        spark, tmp_path, encounters.stream_watched_encounters, requests=requests_df
    )

    def ingest_encounters_at(*offsets_s):
        lines = [
            make_moving_line(T0 + offset_s, mmsi, 10 * mmsi)
            for offset_s in offsets_s
            for mmsi in (1, 2)
        ]
        write_logs(stream.inbox, {f"at{offsets_s[0]}.txt": lines})
        stream.run()
        return values(
            stream.table(),
            f"start_s - {T0}",
            f"end_s - {T0}",
            "n_minutes",
            "request_id",
        )

    assert ingest_encounters_at(*range(-2100, 1801, 300), 2400) == [
        (-2100, 1800, 14, 7),
        (2400, 2400, 1, 7),
    ]
    assert ingest_encounters_at(2100) == [(-2100, 2400, 16, 7)]


def test_reports_behind_watermark_do_not_change_emitted_batches(spark, tmp_path):
    stream = StreamHarness(
        spark, tmp_path, encounters.stream_windowed_encounters, files_per_step=None
    )
    stream.deliver(
        make_report(1, 1, T0), make_report(2, 2, T0, 10), make_report(3, 9, T0 + 3700)
    )
    late_reports = [
        make_report(4, 3, T0, 20),
        make_report(5, 4, T0 + 60),
        make_report(6, 5, T0 + 60, 10),
    ]
    on_time_reports = [make_report(7, 6, T0 + 3610), make_report(8, 7, T0 + 3610, 10)]
    stream.deliver(*late_reports, *on_time_reports, make_report(9, 9, T0 + 9000))
    emitted_df = spark.read.parquet(str(stream.output))
    assert values(emitted_df, "mmsi1", "mmsi2") == [(1, 2), (2, 1), (6, 7), (7, 6)]


@pytest.fixture
def paired(monkeypatch) -> list:
    """Record the minute offset and MMSI of the snapshots passed to each distance join."""
    join_inputs = []
    original_near_pairs = pairing.near_pairs

    def spy_near_pairs(points, *args, **kwargs):
        join_inputs.append(values(points, f"minute_s - {T0}", "mmsi"))
        return original_near_pairs(points, *args, **kwargs)

    monkeypatch.setattr(pairing, "near_pairs", spy_near_pairs)
    return join_inputs


def test_late_report_recomputes_pairs_only_for_its_minute(spark, tmp_path, paired):
    store = LiveEncounters(spark, str(tmp_path))
    on_time_reports = [
        make_report(t + mmsi, mmsi, T0 + t, 10 * mmsi)
        for t in (0, 60, 120)
        for mmsi in (1, 2)
    ]
    store.add(make_reports_df(spark, on_time_reports))
    store.add(make_reports_df(spark, [make_report(0, 2, T0, 500)]))
    assert paired[-1] == [(0, 1), (0, 2)]
    assert values(store.read(), f"minute_s - {T0}") == [(60,), (60,)]


def test_distance_join_is_limited_to_watched_and_nearby_vessels(
    spark, tmp_path, paired
):
    requests_df = make_df(spark, [(7, 2, None, None)], schemas.TRACK_REQUEST_SCHEMA)
    stream = StreamHarness(
        spark, tmp_path, encounters.stream_watched_encounters, requests=requests_df
    )
    positions = enumerate((0, 90, 180, 5000, 5010), 1)
    write_logs(
        stream.inbox,
        {"a.txt": [make_moving_line(T0, *position) for position in positions]},
    )
    stream.run()
    assert paired == [[(0, 1), (0, 2), (0, 3)]]
    assert values(stream.table(), "mmsi", "other_mmsi") == [(2, 1), (2, 3)]
