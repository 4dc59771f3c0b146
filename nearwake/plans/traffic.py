"""Queries for traffic statistics per region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearwake.jobs.history import count_vessels
from nearwake.operators import traffic
from nearwake.plans import inputs
from nearwake.workspace import scratch_path


def region_encounter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute encounter rates relative to traffic by region and half hour, with subtotals."""
    return traffic.region_encounter_rates(inputs.snapshots(spark, data_dir))


def approx_vessel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels from stored sketches by region and half hour, with subtotals."""
    feed = inputs.position_reports(spark, data_dir)
    return count_vessels(spark, feed, scratch_path(spark, "sketches")).rows


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per region and transponder class."""
    return traffic.approx_speed_quantiles(inputs.position_reports(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-volume senders (heavy hitters) in each region's feed."""
    return traffic.approx_heavy_senders(inputs.position_reports(spark, data_dir))
