"""Vessel encounter analysis: closest approach, geometry, episodes, rendezvous and dark periods.

The ``pairs`` inputs come from :func:`nearwake.operators.encounters.close_pairs`. Each pair has at
most one row per minute, so windows partitioned by pair do not grow with traffic volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, geo, motion
from nearwake.operators.encounters import (
    BATCH_PAIR_KEYS,
    first_minute_aggs,
    both_directions,
)
from nearwake.operators.frames import aggregate
from nearwake.operators.reports import assign_batches
from nearwake.operators.tracks import with_steps

EPISODE_GAP_S = 300

# Rank distances in whole millimetres so that floating-point error cannot break ties.
DISTANCE_MM_EXPR = "floor(distance_m * 1000 + 0.5D)"

_FIRST_POSITION_AGGS = (
    "min_by(lat1, minute_s) AS lat",
    "min_by(lon1, minute_s) AS lon",
)


def closest_approach(pairs: DataFrame) -> DataFrame:
    """Return each pair's minute of closest approach per batch. Snapshots must include ``sog``."""
    fields = (
        "minute_s AS closest_minute_s, distance_m, lat1 AS lat, lon1 AS lon, sog1, sog2"
    )
    return aggregate(
        assign_batches(pairs),
        BATCH_PAIR_KEYS,
        "count(*) AS n_minutes",
        "min(minute_s) AS first_minute_s",
        f"min_by(struct({fields}), struct({DISTANCE_MM_EXPR}, minute_s)) AS closest",
    ).selectExpr(*BATCH_PAIR_KEYS, "n_minutes", "first_minute_s", "closest.*")


def encounter_geometry(pairs: DataFrame) -> DataFrame:
    """Classify each pair's first encounter per batch as same-way, crossing or head-on.

    Snapshots must include ``sog`` and ``cog``.
    """
    kind_expr = """
        CASE WHEN angle_deg <= 45 THEN 'same_way'
             WHEN angle_deg < 135 THEN 'crossing'
             WHEN angle_deg >= 135 THEN 'head_on'
             ELSE 'unknown' END AS kind"""
    with_angle = pairs.withColumn(
        "angle_deg", F.round(motion.course_difference("cog1", "cog2"), 1)
    )
    aggs = first_minute_aggs("sog1", "sog2", "angle_deg")
    return aggregate(assign_batches(with_angle), BATCH_PAIR_KEYS, *aggs).selectExpr(
        "*", kind_expr
    )


def sessionize_minutes(
    minutes: DataFrame,
    pair_keys: Sequence[str],
    *aggs: str,
    max_gap_s: int = EPISODE_GAP_S,
) -> DataFrame:
    """Sessionize each pair's close minutes into episodes, splitting on gaps over ``max_gap_s``."""
    window = f"PARTITION BY {', '.join(pair_keys)} ORDER BY minute_s"
    is_same_episode = f"minute_s - lag(minute_s) OVER ({window}) <= {max_gap_s}"
    with_starts = minutes.selectExpr(
        "*", f"IF({is_same_episode}, NULL, minute_s) AS _opened_s"
    )
    return aggregate(
        with_starts.selectExpr("*", f"max(_opened_s) OVER ({window}) AS start_s"),
        [*pair_keys, "start_s"],
        "max(minute_s) AS end_s",
        "count(*) AS n_minutes",
        "min(distance_m) AS min_distance_m",
        *aggs,
    )


def encounter_episodes(pairs: DataFrame, max_gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Return each pair's proximity episodes, which may span batch boundaries."""
    aggs = ("avg(distance_m) AS mean_distance_m", *_FIRST_POSITION_AGGS)
    return sessionize_minutes(pairs, ["mmsi1", "mmsi2"], *aggs, max_gap_s=max_gap_s)


def find_harbour_cells(fixes: DataFrame, min_vessels: int = 3) -> DataFrame:
    """Return cells where at least ``min_vessels`` vessels were stationary, plus adjacent cells."""
    stationary_fixes = fixes.filter("sog = 0").withColumns(geo.grid_cell())
    return (
        aggregate(
            stationary_fixes, ["cell_y", "cell_x"], "count(DISTINCT mmsi) AS n_vessels"
        )
        .filter(f"n_vessels >= {min_vessels}")
        .selectExpr("explode(sequence(cell_y - 1, cell_y + 1)) AS cell_y", "cell_x")
        .selectExpr("cell_y", "explode(sequence(cell_x - 1, cell_x + 1)) AS cell_x")
    )


def open_water_rendezvous(
    pairs: DataFrame, fixes: DataFrame, max_sog: float = 2, min_duration_s: int = 600
) -> DataFrame:
    """Find long episodes of two slow vessels outside harbours. Snapshots must include ``sog``."""
    slow_pairs = pairs.filter(f"sog1 < {max_sog} AND sog2 < {max_sog}")
    pairs_at_sea = slow_pairs.withColumns(geo.grid_cell("lat1", "lon1")).join(
        find_harbour_cells(fixes), ["cell_y", "cell_x"], "left_anti"
    )
    episodes = sessionize_minutes(
        pairs_at_sea, ["mmsi1", "mmsi2"], *_FIRST_POSITION_AGGS
    )
    return episodes.filter(f"end_s - start_s >= {min_duration_s}")


def dark_periods(
    fixes: DataFrame, pairs: DataFrame, min_gap_s: int = 1800, margin_s: int = 1800
) -> DataFrame:
    """Find long reporting gaps and count the vessels encountered within ``margin_s`` of each.

    A vessel has no close pairs during a gap, so only batches around its start and end are searched.
    """
    batch_margin_s = (margin_s // clock.BATCH_S + 1) * clock.BATCH_S
    batches_before = (
        f"sequence(start_batch_s - {batch_margin_s}, start_batch_s, {clock.BATCH_S})"
    )
    batches_after = (
        f"sequence(end_batch_s, end_batch_s + {batch_margin_s}, {clock.BATCH_S})"
    )
    batch_cols = {
        f"{bound}_batch_s": clock.floor_to_period(f"{bound}_s", clock.BATCH_S)
        for bound in ("start", "end")
    }
    gaps = (
        with_steps(fixes)
        .filter(f"step_s > {min_gap_s}")
        .selectExpr(
            "mmsi",
            "before.rx_s AS start_s",
            "rx_s AS end_s",
            "before.lat",
            "before.lon",
            "step_m AS moved_m",
        )
    )
    gap_batches = gaps.withColumns(batch_cols).selectExpr(
        "*", f"explode(array_union({batches_before}, {batches_after})) AS batch_start_s"
    )
    encounters = assign_batches(both_directions(pairs)).selectExpr(
        "mmsi1 AS mmsi", "batch_start_s", "minute_s", "mmsi2"
    )
    in_margin = f"minute_s BETWEEN start_s - {margin_s} AND end_s + {margin_s}"
    return aggregate(
        gap_batches.join(encounters, ["mmsi", "batch_start_s"], "left"),
        gaps.columns,
        f"count(DISTINCT IF({in_margin}, mmsi2, NULL)) AS n_partners",
    )
