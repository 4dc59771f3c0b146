"""The output of each stage of the main jobs, for tracing where a row is dropped or changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.functions import geo
from nearwake.operators import (
    archive,
    decoding,
    encounters,
    inspection,
    layers,
    reports,
    sentences,
)
from nearwake.operators.ordered import lag_value
from nearwake.operators.tracks import window_over_track
from nearwake.plans import inputs
from nearwake.sources import encounters as encounter_files
from nearwake.sources import logs
from nearwake.workspace import scratch_path


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each log line into its own timestamp, payload and fill digit."""
    split_lines = sentences.split_sentences(inputs.log_lines(spark, data_dir))
    return split_lines.selectExpr("file", "line_no", "own_stamp", "payload", "fill")


def classify_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's status and rejection reason, if any."""
    classified_lines = inputs.parsed_sentences(spark, data_dir)
    return classified_lines.selectExpr("file", "line_no", "status", "reason")


def carry_forward_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log line's timestamp, forward-filled where missing."""
    timestamped_lines = sentences.carry_forward_stamp(inputs.log_lines(spark, data_dir))
    return timestamped_lines.selectExpr("file", "line_no", "stamp")


def normalize_receive_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each timestamp in the logs to Unix seconds."""
    lines = sentences.with_own_stamp(inputs.log_lines(spark, data_dir))
    normalized_lines = sentences.normalize_receive_time(
        lines.filter("own_stamp IS NOT NULL"), "own_stamp"
    )
    return normalized_lines.selectExpr("file", "line_no", "own_stamp", "rx_s")


def sample_every_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every tenth log line, counting continuously across files."""
    sampled_lines = archive.sample_every_nth(inputs.log_lines(spark, data_dir), 10)
    return sampled_lines.selectExpr("sample_no", "file", "line_no", "line")


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the message types used for encounter detection."""
    fields = [*decoding.REPORT_FIELDS, "cog", "heading"]
    messages = decoding.decode_positions(
        inputs.parsed_sentences(spark, data_dir), fields
    )
    return messages.selectExpr("file", "line_no", "msg_type", "mmsi", *fields)


def decode_other_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode station and buoy messages, long-range and static reports, and all remaining types."""
    fields = [
        "lat",
        "lon",
        "station_s",
        "aid_type",
        "part_no",
        "name",
        "ship_type",
        "callsign",
    ]
    messages = decoding.decode_other_messages(
        inputs.parsed_sentences(spark, data_dir), fields
    )
    return messages.selectExpr("file", "line_no", "msg_type", "mmsi", *fields)


def write_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all decoded messages as JSON Lines and read them back."""
    store_path = scratch_path(spark, "messages")
    logs.write_decoded(
        decoding.decode_archive(inputs.log_lines(spark, data_dir)), store_path, "json"
    )
    return logs.scan_decoded(spark, store_path, "json")


def extract_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract position reports from the raw logs."""
    return decoding.decode_reports(inputs.log_lines(spark, data_dir))


def filter_valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded feed to reports with an MMSI and a valid position."""
    return reports.filter_valid_positions(inputs.position_reports(spark, data_dir))


def filter_timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded feed to reports with a receive time and a UTC second."""
    return reports.filter_timed(inputs.position_reports(spark, data_dir))


def filter_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the decoded feed to reports with a speed above zero."""
    return reports.filter_moving(inputs.position_reports(spark, data_dir))


def filter_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports of the two vessels in each track request."""
    requested_vessels = inspection.requested_vessels(
        inputs.track_requests(spark, data_dir)
    )
    matched_reports = inspection.filter_vessels(
        inputs.position_reports(spark, data_dir), requested_vessels
    )
    return matched_reports.selectExpr(
        *requested_vessels.columns, "file", "line_no", "rx_s", "lat", "lon"
    )


def slice_around_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request with a batch, return its vessels' reports in that and adjacent batches."""
    batch_requests = inputs.track_requests(spark, data_dir).filter(
        "batch_end_s IS NOT NULL"
    )
    requested_vessels = inspection.requested_vessels(batch_requests)
    feed = inputs.position_reports(spark, data_dir)
    matched_reports = inspection.join_requests(
        feed, requested_vessels, schemas.ARRIVAL_ORDER
    )
    return matched_reports.selectExpr(
        *requested_vessels.columns, "file", "line_no", "rx_s", "lat", "lon"
    )


def bucket_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report in the decoded feed to a minute bucket."""
    bucketed_reports = reports.bucket_minute(inputs.position_reports(spark, data_dir))
    return bucketed_reports.selectExpr("file", "line_no", "rx_s", "minute_s")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each report in the decoded feed to a minute bucket and a half-hour batch."""
    return reports.assign_batches(bucket_minute(spark, data_dir))


def assign_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid report to a 10-degree region."""
    reports_with_region = reports.assign_region(filter_valid_positions(spark, data_dir))
    return reports_with_region.selectExpr("file", "line_no", "lat", "lon", "region")


def haversine_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between consecutive fixes of each vessel."""
    lagged_fixes = window_over_track(
        inputs.fixes(spark, data_dir), before=lag_value("struct(lat, lon)")
    )
    distances = reports.haversine_distance(
        lagged_fixes, "before.lat", "before.lon", "lat", "lon"
    )
    return distances.selectExpr("mmsi", "rx_s", "distance_m")


def project_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the reports within the track map's bounds to Mercator coordinates."""
    points = layers.project_mercator(
        inputs.position_reports(spark, data_dir), geo.TRACK_LON_LIMIT
    )
    return points.selectExpr("file", "line_no", "lat", "lon", "map_x", "map_y")


def snapshot_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first position by arrival order for each moving vessel and minute."""
    return inputs.snapshots(spark, data_dir)


def cluster_by_time_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster snapshots by minute and sort each minute's rows by region."""
    return reports.cluster_by_time_region(inputs.snapshots(spark, data_dir))


def distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the decoded feed's close pairs by batch and ordered pair."""
    return encounters.find_encounters(inputs.snapshots(spark, data_dir))


def write_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write encounters for the earlier files, then atomically overwrite with the full feed's."""
    output_path = scratch_path(spark, "encounters")
    feed = inputs.position_reports(spark, data_dir)
    for input_reports in (archive.split_into_deliveries(feed)[0], feed):
        detected_encounters = encounters.find_encounters(
            reports.snapshot_per_minute(input_reports)
        )
        encounter_files.write_encounters(detected_encounters, output_path, "versioned")
    return encounter_files.scan_encounters(spark, output_path, "versioned")


def scan_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the decoded feed's encounters to one text file per batch and read them back."""
    prefix = scratch_path(spark, "flags")
    encounter_files.write_encounters(
        distinct_pairs(spark, data_dir), prefix, "row_text"
    )
    return encounter_files.scan_encounters(spark, prefix, "row_text")
