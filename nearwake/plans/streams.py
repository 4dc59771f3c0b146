"""Queries that replay a stored feed through each streaming job and return its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.jobs.live import LiveEncounters, WatchedEpisodes
from nearwake.plans import inputs
from nearwake.streaming import encounters, reports, silence, traffic
from nearwake.streaming.replay import replay_logs, replay_reports


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode position reports from log files as they arrive."""
    output_path = replay_logs(
        spark, inputs.table_path(data_dir, "log_lines"), reports.stream_ingest
    )
    return reports.ingested_reports(spark, output_path).read().drop("step")


def stream_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounters published from a stream of reports."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    return LiveEncounters(
        spark, replay_reports(spark, feed_path, encounters.stream_encounters)
    ).read()


def stream_distinct_broadcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed broadcasts, dropping repeated receptions and redelivered files."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    output_path = replay_reports(spark, feed_path, reports.stream_distinct_broadcasts)
    return (
        reports.distinct_broadcasts(spark, output_path)
        .read()
        .drop("batch_start_s", "step")
    )


def stream_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and vessels per region in 30-minute windows that slide every five minutes."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    output_path = replay_reports(spark, feed_path, traffic.stream_region_traffic)
    return traffic.region_traffic(spark, output_path).read().drop("batch_start_s")


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's last known position."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    output_path = replay_reports(spark, feed_path, reports.stream_latest_positions)
    return reports.latest_positions(spark, output_path).read()


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for moving vessels with no report for ten minutes, closed if reports resume."""
    feed_path = inputs.table_path(data_dir, "position_reports")
    output_path = replay_reports(spark, feed_path, silence.stream_silence_alerts)
    return silence.silence_alerts(spark, output_path).read().drop("resumed_day_s")


def stream_watched_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes in streamed raw logs where a watched vessel is close to another vessel."""
    logs_path = inputs.table_path(data_dir, "log_lines")
    requests = inputs.track_requests(spark, data_dir)
    output_path = replay_logs(
        spark, logs_path, encounters.stream_watched_encounters, requests=requests
    )
    return WatchedEpisodes(spark, output_path).read()
