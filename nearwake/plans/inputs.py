"""Readers for the input tables of a data folder, and derived tables shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.operators import encounters, reports, sentences
from nearwake.operators.arrival import with_arrival_key
from nearwake.sources.encounters import read_encounters
from nearwake.sources.logs import read_logs
from nearwake.sources.tables import read_reports, read_requests


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw receiver logs, one row per line."""
    return read_logs(spark, table_path(data_dir, "log_lines"))


def position_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of already decoded position reports."""
    return read_reports(spark, table_path(data_dir, "position_reports"))


def saved_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read previously detected encounters."""
    return read_encounters(spark, table_path(data_dir, "saved_encounters"))


def track_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read analysts' requests for the tracks of a vessel pair."""
    return read_requests(spark, table_path(data_dir, "track_requests"))


def parsed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentences.parse_sentences(log_lines(spark, data_dir))


def snapshots(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return reports.snapshot_per_minute(
        with_arrival_key(position_reports(spark, data_dir)), extra_cols
    )


def fixes(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return reports.fix_per_second(position_reports(spark, data_dir), extra_cols)


def close_pairs(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return encounters.close_pairs(snapshots(spark, data_dir, *extra_cols))
