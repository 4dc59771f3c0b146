"""Queries on the movement of individual vessels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.operators import activity, encounters, routes, shared_ids, tracks
from nearwake.plans import inputs


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each track into continuous segments, with their length and duration."""
    return tracks.track_segments(inputs.fixes(spark, data_dir))


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and duration of each vessel stop."""
    return tracks.vessel_stops(inputs.fixes(spark, data_dir))


def harbour_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each harbour call with the number of vessels encountered at sea in the prior day."""
    pairs = inputs.close_pairs(spark, data_dir)
    return activity.harbour_calls(inputs.fixes(spark, data_dir), pairs)


def vessel_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate moving, stopped and unreported time, distance and encounters per vessel and day."""
    detected_encounters = encounters.find_encounters(inputs.snapshots(spark, data_dir))
    return activity.daily_activity(inputs.fixes(spark, data_dir), detected_encounters)


def region_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic that crosses from one region to another."""
    return tracks.region_transitions(inputs.fixes(spark, data_dir))


def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks to the fixes needed to reconstruct them within a 50 m tolerance."""
    return tracks.simplify_tracks(inputs.fixes(spark, data_dir))


def position_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-point outliers where a track jumps away and immediately returns."""
    return tracks.position_spikes(inputs.fixes(spark, data_dir))


def shared_mmsi_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs that appear to be used by several transponders at once."""
    return tracks.shared_mmsi_suspects(inputs.fixes(spark, data_dir))


def split_shared_mmsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the reports of shared MMSIs into one track per physical vessel."""
    return shared_ids.split_shared_mmsi(inputs.position_reports(spark, data_dir))


def approx_similar_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vessels that sailed nearly the same route, together or at different times."""
    return routes.similar_routes(inputs.snapshots(spark, data_dir))
