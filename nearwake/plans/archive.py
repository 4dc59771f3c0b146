"""Queries that decode raw logs and audit the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.jobs import archive as jobs
from nearwake.operators import decoding, quality
from nearwake.operators.archive import split_into_deliveries, number_files
from nearwake.operators.joins import join_lookup
from nearwake.plans import inputs
from nearwake.workspace import materialize, scratch_path


def decode_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw logs into the message store and read back the typed, timestamped messages."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.decode_archive(spark, lines, scratch_path(spark, "messages")).rows


def append_new_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's inventory after loading every other file, then all files twice."""
    lines = inputs.log_lines(spark, data_dir)
    store_path = scratch_path(spark, "messages")
    initial_files = materialize(number_files(lines).filter("file_no % 2 = 1"))
    initial_lines = join_lookup(
        lines, initial_files, ["file"], ["line_no"], "left_semi"
    )
    jobs.append_new_logs(spark, initial_lines, store_path)
    jobs.append_new_logs(spark, lines, store_path)
    return jobs.append_new_logs(spark, lines, store_path).rows


def requested_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track request with a batch, read all its vessels' messages from an indexed store."""
    store_path = scratch_path(spark, "messages")
    output_path = scratch_path(spark, "requested")
    jobs.decode_archive(spark, inputs.log_lines(spark, data_dir), store_path, "indexed")
    batch_requests = inputs.track_requests(spark, data_dir).filter(
        "batch_end_s IS NOT NULL"
    )
    return jobs.requested_messages(spark, store_path, batch_requests, output_path).rows


def refile_logs_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive as one log per minute and read it back.

    Duplicates and lines without a timestamp are dropped.
    """
    lines = inputs.log_lines(spark, data_dir)
    return jobs.refile_logs_by_minute(spark, lines, scratch_path(spark, "refiled")).rows


def upsert_vessel_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's current name, call sign and ship type after two incremental loads."""
    store_path = scratch_path(spark, "register")
    for delivery in split_into_deliveries(inputs.log_lines(spark, data_dir)):
        register = jobs.upsert_vessel_register(spark, delivery, store_path).rows
    return register


def stamp_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line with its timestamp, receive time, payload and status."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.stamp_sentences(spark, lines, scratch_path(spark, "sentences")).rows


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every log line that fails to decode, with the rejection reason."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.quarantine_rejected_lines(
        spark, lines, scratch_path(spark, "quarantine")
    ).rows


def two_part_static_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode names, draughts and destinations from messages that span two lines."""
    return decoding.decode_voyage_messages(inputs.log_lines(spark, data_dir))


def decode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's files, lines, decoded lines and map points, with the success rate."""
    return quality.decode_summary(inputs.parsed_sentences(spark, data_dir))


def running_decode_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative decode success rate after each log file."""
    return quality.running_decode_rate(inputs.parsed_sentences(spark, data_dir))


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each pipeline stage, from raw lines to encounters."""
    return quality.stage_funnel(inputs.log_lines(spark, data_dir))


def message_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the raw feed by half hour and message type, showing how much detection can use."""
    return quality.message_type_mix(inputs.log_lines(spark, data_dir))


def checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the corrupted lines per log file, and how many of them still decode."""
    return quality.checksum_audit(inputs.parsed_sentences(spark, data_dir))


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the offsets between receive timestamps and the times shore stations broadcast."""
    return quality.station_clock_offsets(inputs.log_lines(spark, data_dir))


def late_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late reports, missing timestamps and duplicates per file of the decoded feed."""
    return quality.late_report_audit(inputs.position_reports(spark, data_dir))


def region_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of five minutes or more with no reports from a region."""
    return quality.region_coverage_gaps(inputs.position_reports(spark, data_dir))
