"""Nearest neighbours and predicted close passes within a nautical mile of each moving vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions import geo, motion
from nearwake.operators.approaches import DISTANCE_MM_EXPR
from nearwake.operators.encounters import CLOSE_RADIUS_M, both_directions
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.proximity import near_pairs
from nearwake.workspace import materialize


def nearest_vessel(
    snapshots: DataFrame, radius_m: float = geo.NAUTICAL_MILE_M
) -> DataFrame:
    """Count each snapshot's same-minute neighbours within ``radius_m`` and find the nearest.

    Vessels at identical positions are collapsed to one point for the search, so the cost stays
    linear in their number. The lowest MMSI represents each position and breaks distance ties.
    """
    position_keys = ["minute_s", "lat", "lon"]
    window = (
        f"PARTITION BY {', '.join(position_keys)} ORDER BY mmsi "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    vessels = materialize(snapshots.selectExpr(*position_keys, "mmsi"))
    positions = aggregate(
        vessels, position_keys, "min(mmsi) AS mmsi", "count(*) AS size"
    )
    neighbour_stats = aggregate(
        both_directions(
            near_pairs(positions, radius_m, ["minute_s"], same_position=True)
        ),
        position_keys,
        "sum(size2) AS n_around",
        f"min(struct({DISTANCE_MM_EXPR} AS mm, mmsi2 AS mmsi, distance_m)) AS best_around",
    )
    colocated_mmsi = (
        f"IF(mmsi = min(mmsi) OVER ({window}), nth_value(mmsi, 2) OVER ({window}), "
        f"min(mmsi) OVER ({window})) AS mate"
    )
    colocated_candidate = (
        "IF(mate IS NULL, NULL, struct(0L AS mm, mate AS mmsi, 0D AS distance_m))"
    )
    return (
        vessels.selectExpr(
            "*", f"count(*) OVER ({window}) - 1 AS n_mates", colocated_mmsi
        )
        .join(neighbour_stats, position_keys, "left")
        .selectExpr("*", f"least(best_around, {colocated_candidate}) AS best")
        .selectExpr(
            "minute_s",
            "mmsi",
            "n_mates + coalesce(n_around, 0) AS n_neighbours",
            "best.mmsi AS nearest_mmsi",
            "best.distance_m",
        )
    )


def predicted_close_passes(
    snapshots: DataFrame,
    max_cpa_m: float = CLOSE_RADIUS_M,
    horizon_s: int = 600,
    radius_m: float = geo.NAUTICAL_MILE_M,
) -> DataFrame:
    """Find pairs within ``radius_m`` that will come within ``max_cpa_m`` at constant velocity.

    ``tcpa_s`` is the time to the closest point of approach (CPA) and ``cpa_m`` is the distance at
    that point, both computed on a local plane. ``snapshots`` must include ``sog`` and ``cog``.
    """
    moving = snapshots.filter(motion.has_velocity()).withColumns(motion.velocity())
    points = moving.selectExpr("minute_s", "mmsi", "lat", "lon", "v_north", "v_east")
    relative_motion = (
        near_pairs(points, radius_m, ["minute_s"])
        .withColumns(geo.plane_offset("lat1", "lon1", "lat2", "lon2"))
        .selectExpr(
            "*", "v_north2 - v_north1 AS dv_north", "v_east2 - v_east1 AS dv_east"
        )
    )
    tcpa_numerator = "-(north_m * dv_north + east_m * dv_east)"
    passes = relative_motion.selectExpr(
        "*",
        f"try_divide({tcpa_numerator}, dv_north * dv_north + dv_east * dv_east) AS tcpa_s",
    ).selectExpr(
        "minute_s",
        "mmsi1",
        "mmsi2",
        "distance_m",
        "tcpa_s",
        "hypot(north_m + dv_north * tcpa_s, east_m + dv_east * tcpa_s) AS cpa_m",
    )
    return evaluate_once(passes, "distance_m", "tcpa_s", "cpa_m").filter(
        f"distance_m >= {max_cpa_m} AND tcpa_s > 0 AND tcpa_s <= {horizon_s} AND cpa_m < {max_cpa_m}"
    )
