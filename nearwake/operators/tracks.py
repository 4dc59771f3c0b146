"""Analyses of each vessel's fixes in time order.

A *step* connects two consecutive fixes of a vessel. Windows are partitioned by vessel and day, so
a partition holds at most 86,400 fixes regardless of how many transponders share the MMSI.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, geo, motion
from nearwake.functions.kernels import essential_points
from nearwake.operators.frames import aggregate
from nearwake.operators.ordered import (
    WindowFunction,
    lead_value,
    preceding_max,
    last_non_null,
    window_over_blocks,
    lag_value,
    running_sum,
)
from nearwake.workspace import ScratchSpace, materialize

FIXES_PER_STRETCH = 500_000
_FIX_STRUCT = "struct(rx_s, lat, lon, sog)"
_SEGMENT_KEYS = ["mmsi", "stretch"]


def window_over_track(fixes: DataFrame, **columns: WindowFunction) -> DataFrame:
    """Add window ``columns`` computed over each vessel's fixes in time order."""
    return window_over_blocks(_with_day(fixes), ["mmsi"], "day_s", ["rx_s"], **columns)


def with_steps(fixes: DataFrame) -> DataFrame:
    """Add the step that ends at each fix: ``before``, ``step_s``, ``step_m`` and ``is_jump``.

    ``before`` is a struct of the previous fix's columns. All are null at a vessel's first fix.
    """
    fix_struct = (
        f"struct({', '.join(name for name in fixes.columns if name != 'mmsi')})"
    )
    metrics = {
        "step_s": F.expr("rx_s - before.rx_s"),
        "step_m": geo.distance_m("before.lat", "before.lon", "lat", "lon"),
    }
    steps = window_over_track(fixes, before=lag_value(fix_struct)).withColumns(metrics)
    return steps.withColumn("is_jump", motion.is_position_jump("step_m", "step_s"))


def track_segments(fixes: DataFrame, max_step_s: int = 600) -> DataFrame:
    """Split tracks at time gaps and position jumps into segments that can be drawn as lines."""
    continues_segment = (
        f"coalesce(step_s <= {max_step_s} AND NOT is_jump, false) AS continues"
    )
    flagged_steps = with_steps(fixes).selectExpr("*", continues_segment)
    segmented_steps = window_over_track(
        flagged_steps, segment_no=running_sum("IF(continues, 0, 1)")
    )
    return aggregate(
        segmented_steps,
        ["mmsi", "segment_no"],
        "min(rx_s) AS start_s",
        "max(rx_s) AS end_s",
        "min_by(lat, rx_s) AS start_lat",
        "min_by(lon, rx_s) AS start_lon",
        "max_by(lat, rx_s) AS end_lat",
        "max_by(lon, rx_s) AS end_lon",
        "count(*) AS n_fixes",
        "sum(IF(continues, step_m, 0)) AS length_m",
    )


def vessel_stops(
    fixes: DataFrame,
    max_sog: float = 0.5,
    max_step_s: int = 900,
    min_duration_s: int = 600,
) -> DataFrame:
    """Find runs of consecutive slow fixes, with each run's start position and swing radius."""
    continues_stop = (
        f"before.sog < {max_sog} AND step_s <= {max_step_s} AND NOT is_jump"
    )
    slow_fixes = (
        with_steps(fixes)
        .where(f"sog < {max_sog}")
        .selectExpr(
            "*",
            f"IF({continues_stop}, NULL, struct(rx_s AS start_s, lat, lon)) AS origin",
        )
    )
    fixes_with_origin = window_over_track(
        slow_fixes, origin=last_non_null("origin")
    ).withColumn("swing_m", geo.distance_m("origin.lat", "origin.lon", "lat", "lon"))
    return aggregate(
        fixes_with_origin.selectExpr("mmsi", "rx_s", "swing_m", "origin.*"),
        ["mmsi", "start_s"],
        "max(rx_s) AS end_s",
        "count(*) AS n_fixes",
        "min(lat) AS lat",
        "min(lon) AS lon",
        "max(swing_m) AS radius_m",
    ).where(f"end_s - start_s >= {min_duration_s}")


def region_transitions(fixes: DataFrame) -> DataFrame:
    """Count the steps that cross from one region into another, excluding position jumps."""
    region_columns = {
        "from_region": geo.region("before.lat", "before.lon"),
        "to_region": geo.region(),
    }
    steps = with_steps(fixes).withColumns(region_columns)
    return aggregate(
        steps.where("from_region != to_region AND NOT is_jump"),
        list(region_columns),
        "count(*) AS n_crossings",
        "count(DISTINCT mmsi) AS n_vessels",
        "min(rx_s) AS first_s",
        "max(rx_s) AS last_s",
    )


def shared_mmsi_suspects(
    fixes: DataFrame, min_jumps: int = 5, max_steps_per_jump: int = 10
) -> DataFrame:
    """Find MMSIs whose frequent position jumps indicate use by multiple transponders."""
    region_stats = aggregate(
        with_steps(fixes).withColumn("region", geo.region()),
        ["mmsi", "region"],
        "count(step_s) AS n_steps",
        "count_if(is_jump) AS n_jumps",
        "max(IF(is_jump, step_m, NULL)) AS max_jump_m",
        "min(IF(is_jump, rx_s, NULL)) AS first_jump_s",
    )
    return aggregate(
        region_stats,
        ["mmsi"],
        "sum(n_steps) AS n_steps",
        "sum(n_jumps) AS n_jumps",
        "max(max_jump_m) AS max_jump_m",
        "min(first_jump_s) AS first_jump_s",
        "count(*) AS n_regions",
    ).where(f"n_jumps >= {min_jumps} AND n_jumps * {max_steps_per_jump} >= n_steps")


def position_spikes(fixes: DataFrame) -> DataFrame:
    """Find single-fix outliers, where the position jumps off the track and immediately returns."""
    distances = {
        "in_m": geo.distance_m("before.lat", "before.lon", "lat", "lon"),
        "out_m": geo.distance_m("lat", "lon", "after.lat", "after.lon"),
        "past_m": geo.distance_m("before.lat", "before.lon", "after.lat", "after.lon"),
    }
    return (
        window_over_track(
            fixes, before=lag_value(_FIX_STRUCT), after=lead_value(_FIX_STRUCT)
        )
        .withColumns(distances)
        .where(motion.is_position_jump("in_m", "rx_s - before.rx_s"))
        .where(motion.is_position_jump("out_m", "after.rx_s - rx_s"))
        .where(~motion.is_position_jump("past_m", "after.rx_s - before.rx_s"))
        .selectExpr("mmsi", "rx_s", "lat", "lon", "in_m", "out_m")
    )


def resample_tracks(fixes: DataFrame, max_step_s: int = 300) -> DataFrame:
    """Moving vessels' positions at whole minutes: ``minute_s, mmsi, lat, lon``.

    A minute without a fix of its own is interpolated along its step, if that is short, is no jump
    and has a moving fix at both ends.
    """
    can_interpolate = f"before.sog > 0 AND step_s <= {max_step_s} AND NOT is_jump"
    interpolation_columns = {
        "first_s": clock.floor_to_period(f"after_s + {clock.MINUTE_S}", clock.MINUTE_S),
        "last_s": clock.floor_to_period("rx_s", clock.MINUTE_S),
        "eastward": geo.wrap_degrees("lon - before.lon"),
    }
    samples = (
        with_steps(fixes)
        .where("sog > 0")
        .selectExpr(
            "*",
            f"explode(array(IF({can_interpolate}, before.rx_s, rx_s - 1))) AS after_s",
        )
        .withColumns(interpolation_columns)
        .where("first_s <= last_s")
        .selectExpr(
            "*", f"explode(sequence(first_s, last_s, {clock.MINUTE_S})) AS minute_s"
        )
        .selectExpr("*", "(minute_s - before.rx_s) / step_s AS share")
        .withColumn("lon_between", geo.wrap_degrees("before.lon + share * eastward"))
    )
    return samples.selectExpr(
        "minute_s",
        "mmsi",
        "IF(minute_s = rx_s, lat, before.lat + share * (lat - before.lat)) AS lat",
        "IF(minute_s = rx_s, lon, lon_between) AS lon",
    )


def simplify_tracks(fixes: DataFrame, tolerance_m: float = 50) -> DataFrame:
    """Keep the fixes from which all others can be interpolated in time to within ``tolerance_m``.

    A task simplifies a segment (``stretch``) of up to ``FIXES_PER_STRETCH`` fixes between two
    retained fixes. Larger segments are first split in Spark using the same rule, so the size limit
    does not affect which fixes are retained.
    """
    with ScratchSpace() as scratch:
        full_tracks = fixes.selectExpr(
            "mmsi", f"{-(2**63)}L AS stretch", "rx_s", "lat", "lon"
        )
        pending, small_segments = scratch.keep(full_tracks), []
        while True:
            endpoint_aggs = (
                f"{agg}(struct(rx_s, lat, lon)) AS {agg}_fix" for agg in ("min", "max")
            )
            segment_stats = aggregate(
                pending, _SEGMENT_KEYS, "count(*) AS n", *endpoint_aggs
            )
            oversized = scratch.keep(
                segment_stats.where(f"n > {max(FIXES_PER_STRETCH, 2)}")
            )
            if oversized.isEmpty():
                break
            small_segments.append(
                scratch.keep(pending.join(oversized, _SEGMENT_KEYS, "left_anti"))
            )
            subsegments = scratch.keep(
                _split_segments(pending.join(oversized, _SEGMENT_KEYS), tolerance_m)
            )
            scratch.release(pending, oversized)
            pending = subsegments
        simplified = _simplify_segments(
            reduce(DataFrame.unionByName, small_segments, pending), tolerance_m
        )
        return materialize(simplified.drop("stretch").distinct())


def _split_segments(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    """Run one pass of :func:`essential_points`. A split point belongs to both adjacent segments."""
    rank_expr = "struct(error, -abs((rx_s - min_fix.rx_s) - (max_fix.rx_s - rx_s)), -rx_s) AS rank"
    interpolated_position = (
        "min_fix.lat + share * (max_fix.lat - min_fix.lat)",
        "min_fix.lon + share * eastward",
    )
    scored_fixes = (
        _with_day(fixes)
        .withColumn("eastward", geo.wrap_degrees("max_fix.lon - min_fix.lon"))
        .selectExpr(
            "*", "(rx_s - min_fix.rx_s) / (max_fix.rx_s - min_fix.rx_s) AS share"
        )
        .withColumn("error", geo.distance_m("lat", "lon", *interpolated_position))
        .selectExpr(
            *_SEGMENT_KEYS,
            "day_s",
            "rx_s",
            "lat",
            "lon",
            "share IN (0, 1) AS is_end",
            rank_expr,
        )
    )
    with_max_error = scored_fixes.join(
        aggregate(scored_fixes, _SEGMENT_KEYS, "max(rank) AS worst"), _SEGMENT_KEYS
    )
    excursion_id = running_sum("IF(rank.error <= worst.error / 2, 1, 0)")
    split_candidates = window_over_blocks(
        with_max_error, _SEGMENT_KEYS, "day_s", ["rx_s"], excursion=excursion_id
    ).where(
        f"rank = worst AND rank.error > {tolerance_m} "
        f"OR rank.error > worst.error / 2 + {2 * tolerance_m}"
    )
    split_points = aggregate(
        split_candidates, [*_SEGMENT_KEYS, "excursion"], "max_by(rx_s, rank) AS rx_s"
    )
    flagged_fixes = with_max_error.where(f"is_end OR worst.error > {tolerance_m}").join(
        split_points.selectExpr(*_SEGMENT_KEYS, "rx_s", "rx_s AS cut_s"),
        [*_SEGMENT_KEYS, "rx_s"],
        "left",
    )
    segmented_fixes = window_over_blocks(
        flagged_fixes, _SEGMENT_KEYS, "day_s", ["rx_s"], start_s=preceding_max("cut_s")
    )
    segment_id_expr = (
        "explode(array_compact(array(coalesce(start_s, stretch), cut_s))) AS stretch"
    )
    return segmented_fixes.selectExpr("mmsi", segment_id_expr, "rx_s", "lat", "lon")


def _simplify_segments(fixes: DataFrame, tolerance_m: float) -> DataFrame:
    def simplify(points: pd.DataFrame) -> pd.DataFrame:
        key_changed = np.diff(points[["mmsi", "stretch"]].to_numpy(), axis=0).any(
            axis=1
        )
        is_endpoint = np.r_[True, key_changed] | np.r_[key_changed, True]
        time, lat, lon = (points[name].to_numpy() for name in ("rx_s", "lat", "lon"))
        return points[essential_points(is_endpoint, time, lat, lon, tolerance_m)]

    def simplify_complete_segments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        buffered_segment = None
        for batch in batches:
            points = pd.concat([buffered_segment, batch], ignore_index=True)
            in_last_segment = (points.mmsi == points.mmsi.iat[-1]) & (
                points.stretch == points.stretch.iat[-1]
            )
            buffered_segment = points[in_last_segment]
            if not in_last_segment.all():
                yield simplify(points[~in_last_segment])
        if buffered_segment is not None:
            yield simplify(buffered_segment)

    sorted_fixes = fixes.repartition(*_SEGMENT_KEYS).sortWithinPartitions(
        *_SEGMENT_KEYS, "rx_s"
    )
    return sorted_fixes.mapInPandas(simplify_complete_segments, sorted_fixes.schema)


def _with_day(fixes: DataFrame) -> DataFrame:
    if "day_s" in fixes.columns:
        return fixes
    return fixes.withColumn("day_s", clock.floor_to_period("rx_s", clock.DAY_S))
