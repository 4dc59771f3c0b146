"""Queries that train each model on the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.learning import anomalies, centres, fishing, forecast, lanes, repeats
from nearwake.plans import inputs
from nearwake.workspace import scratch_path


def learn_encounter_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster saved encounter locations and return the twenty cluster centres."""
    saved_encounters = inputs.saved_encounters(spark, data_dir)
    return centres.learn_encounter_centres(
        saved_encounters, scratch_path(spark, "model")
    ).rows


def learn_fishing_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of fishing per vessel and half hour from movement alone."""
    fixes = inputs.fixes(spark, data_dir, "cog", "nav_status")
    return fishing.learn_fishing_activity(fixes, scratch_path(spark, "model")).rows


def learn_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute position forecasts and their errors for the last two hours."""
    snapshots = inputs.snapshots(spark, data_dir, "sog", "cog")
    return forecast.learn_position_forecast(
        snapshots, scratch_path(spark, "model")
    ).rows


def learn_repeat_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's encounter probability in the last three days from earlier history."""
    saved_encounters = inputs.saved_encounters(spark, data_dir)
    return repeats.learn_repeat_encounters(
        saved_encounters, scratch_path(spark, "model")
    ).rows


def learn_track_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tracks and encounters by how anomalous they are for their area."""
    snapshots = inputs.snapshots(spark, data_dir, "sog", "cog")
    return anomalies.learn_track_anomalies(snapshots, scratch_path(spark, "model")).rows


def learn_shipping_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the main shipping lanes as centre lines with width and direction."""
    snapshots = inputs.snapshots(spark, data_dir, "sog", "cog")
    return lanes.learn_shipping_lanes(snapshots, scratch_path(spark, "model")).rows


def encounters_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encounters with the fitted lanes that their vessels followed, or as off-lane."""
    snapshots = inputs.snapshots(spark, data_dir, "sog", "cog")
    model_path = scratch_path(spark, "model")
    lanes.learn_shipping_lanes(snapshots, model_path)
    return lanes.encounters_by_lane(snapshots, model_path)
