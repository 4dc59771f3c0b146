"""Queries for map layers and the tracks that analysts use to inspect encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.jobs import maps as jobs
from nearwake.operators import encounters, inspection, layers, windows
from nearwake.plans import inputs
from nearwake.workspace import scratch_path


def observation_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every position in the raw logs onto a world map."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.observation_layer(spark, lines, scratch_path(spark, "layer")).rows


def sample_observation_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation map points from every tenth log line."""
    return layers.sample_observation_layer(inputs.log_lines(spark, data_dir))


def encounter_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a projected point for each record in one day of encounter text files."""
    input_path = inputs.table_path(data_dir, "flag_lines")
    return jobs.encounter_layer(spark, input_path, scratch_path(spark, "layer")).rows


def detect_and_map_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect encounters in raw logs, write labelled text folders and build the map layer."""
    output_paths = scratch_path(spark, "text"), scratch_path(spark, "layer")
    return jobs.detect_and_map_encounters(
        spark, inputs.log_lines(spark, data_dir), *output_paths
    ).rows


def encounter_file_parse_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative line, record and map point counts over one day's encounter text files."""
    input_path = inputs.table_path(data_dir, "flag_lines")
    return jobs.encounter_file_parse_rate(
        spark, input_path, scratch_path(spark, "rates")
    ).rows


def sample_saved_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a map layer from every fifth saved encounter of the latest day."""
    saved_encounters = inputs.saved_encounters(spark, data_dir)
    return jobs.sample_saved_batches(
        spark, saved_encounters, scratch_path(spark, "layer")
    ).rows


def observation_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and vessels per map tile at four zoom levels."""
    feed = inputs.position_reports(spark, data_dir)
    return jobs.observation_tiles(spark, feed, scratch_path(spark, "tiles")).rows


def vessel_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build projected tracks from raw logs for both vessels in each request."""
    lines = inputs.log_lines(spark, data_dir)
    requests = inputs.track_requests(spark, data_dir)
    return jobs.vessel_tracks(
        spark, lines, scratch_path(spark, "tracks"), requests
    ).rows


def tracks_by_batch_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracks of vessels with an encounter in a file batch, including adjacent batches."""
    lines = inputs.log_lines(spark, data_dir)
    return jobs.tracks_by_batch_label(spark, lines, scratch_path(spark, "tracks")).rows


def track_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, messages and points per label and batch window, with and without sampling."""
    requests = inputs.track_requests(spark, data_dir)
    return windows.track_window_counts(inputs.log_lines(spark, data_dir), requests)


def pair_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between the two vessels in each request, minute by minute."""
    requests = inputs.track_requests(spark, data_dir)
    return inspection.pair_separation(inputs.fixes(spark, data_dir), requests)


def encounter_track_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrounding track coverage and map bounding box for each encounter."""
    detected_encounters = encounters.find_encounters(inputs.snapshots(spark, data_dir))
    return inspection.encounter_track_context(
        detected_encounters, inputs.position_reports(spark, data_dir)
    )
