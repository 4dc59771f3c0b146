"""Exact and sketch-based traffic statistics per region."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import motion, payload
from nearwake.operators.encounters import BATCH_PAIR_KEYS, close_pairs
from nearwake.operators.frames import aggregate
from nearwake.operators.reports import (
    assign_batches,
    assign_region,
    filter_valid_positions,
)

VESSEL_SKETCHES_SCHEMA = (
    "region int, batch_start_s bigint, n_reports bigint, vessels binary"
)

# A HyperLogLog sketch with 2 ** 14 registers has about 0.8% relative error and uses at most 16 kB.
_SKETCH_PRECISION = 14
# Number of sketch counters for each sender that could reach the share threshold.
_COUNTERS_PER_HEAVY_SENDER = 30
_REGION_BATCH_KEYS = ["region", "batch_start_s"]


def region_encounter_rates(snapshots: DataFrame) -> DataFrame:
    """Compute encounters per thousand snapshots by region and batch, with subtotals.

    Each vessel pair is counted once per batch.
    """
    snapshot_counts = aggregate(
        assign_batches(snapshots),
        [*_REGION_BATCH_KEYS, "mmsi"],
        "count(*) AS snapshots",
    )
    encounters = aggregate(
        assign_batches(close_pairs(snapshots)),
        BATCH_PAIR_KEYS,
        "min_by(region1, minute_s) AS region",
    ).selectExpr(*_REGION_BATCH_KEYS, "true AS encounter")
    return _aggregate_with_subtotals(
        snapshot_counts.unionByName(encounters, allowMissingColumns=True),
        "sum(snapshots) AS n_snapshots",
        "count(DISTINCT mmsi) AS n_vessels",
        "count(encounter) AS n_encounters",
    ).selectExpr("*", "1000 * n_encounters / n_snapshots AS per_1000")


def sketch_vessels(reports: DataFrame) -> DataFrame:
    """Compute the report count and a mergeable HyperLogLog sketch of MMSIs per region and batch."""
    timestamped_reports = filter_valid_positions(reports).filter("rx_s IS NOT NULL")
    return aggregate(
        assign_region(assign_batches(timestamped_reports, time="rx_s")),
        _REGION_BATCH_KEYS,
        "count(*) AS n_reports",
        f"hll_sketch_agg(mmsi, {_SKETCH_PRECISION}) AS vessels",
    )


def approx_vessel_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vessels by region and batch, with subtotals, from sketches alone."""
    return _aggregate_with_subtotals(
        sketches,
        "sum(n_reports) AS n_reports",
        "hll_sketch_estimate(hll_union_agg(vessels)) AS approx_vessels",
    )


def approx_speed_quantiles(reports: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 speeds per region and transponder class.

    The relative rank error is 1 / ``accuracy``.
    """
    ais_class = f"""
        CASE WHEN {payload.is_type(payload.CLASS_A_TYPES)} THEN 'A'
             WHEN {payload.is_type(payload.CLASS_B_TYPES)} THEN 'B' END"""
    moving_reports = (
        assign_region(filter_valid_positions(reports))
        .withColumn("ais_class", F.expr(ais_class))
        .filter(f"sog > 0 AND sog < {motion.UNKNOWN_SOG}D AND ais_class IS NOT NULL")
    )
    return aggregate(
        moving_reports,
        ["region", "ais_class"],
        "count(*) AS n_reports",
        f"percentile_approx(sog, array(0.5, 0.9, 0.99), {accuracy}) AS q",
    ).selectExpr(
        "region",
        "ais_class",
        "n_reports",
        "q[0] AS sog_p50",
        "q[1] AS sog_p90",
        "q[2] AS sog_p99",
    )


def approx_heavy_senders(reports: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find heavy hitters: senders with an estimated ``min_share`` or more of a region's reports.

    Only one frequent-items sketch per region and task is shuffled. It is sized to keep the count
    error below an eighth of ``min_share``. Spark rejects sketches that track over a million items.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(_COUNTERS_PER_HEAVY_SENDER / min_share)
    return (
        aggregate(
            assign_region(filter_valid_positions(reports)),
            ["region"],
            "count(*) AS region_reports",
            f"approx_top_k(mmsi, {top_k}, {max_items_tracked}) AS senders",
        )
        .selectExpr("*", "inline(senders) AS (mmsi, approx_reports)")
        .filter(f"approx_reports >= {min_share}D * region_reports")
        .selectExpr("region", "mmsi", "region_reports", "approx_reports")
    )


def _aggregate_with_subtotals(df: DataFrame, *agg_exprs: str) -> DataFrame:
    level_expr = "array('region_batch', 'region', 'batch', 'total')[CAST(grouping_id() AS INT)] AS level"
    totals = df.cube(*_REGION_BATCH_KEYS).agg(*map(F.expr, [level_expr, *agg_exprs]))
    return totals.selectExpr("level", "* EXCEPT (level)")
