"""Detect close encounters between moving vessels.

A *close pair* is two vessels' snapshots in the same minute and region, more than 0 and less than
100 m apart. An *encounter* is an ordered pair's earliest close pair in a 30-minute batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock
from nearwake.operators.archive import label_file_batches
from nearwake.operators.arrival import with_arrival_key
from nearwake.operators.decoding import MOBILE_TYPES, decode_reports
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.proximity import near_pairs
from nearwake.operators.reports import (
    assign_batches,
    assign_region,
    bucket_minute,
    filter_moving,
    filter_usable,
    snapshot_per_minute,
)
from nearwake.operators.tracks import resample_tracks

CLOSE_RADIUS_M = 100
BATCH_PAIR_KEYS = ["batch_start_s", "mmsi1", "mmsi2"]
PAIR_COLUMNS = ["minute_s", "lat", "lon", "mmsi1", "mmsi2", "distance_m"]
UNORDERED_PAIR_WINDOW = (
    "PARTITION BY batch_start_s, least(mmsi1, mmsi2), greatest(mmsi1, mmsi2)"
)


def close_pairs(
    snapshots: DataFrame,
    radius_m: float = CLOSE_RADIUS_M,
    same_region: bool = True,
    scope: Sequence[str] = (),
    split_crowds: bool = False,
) -> DataFrame:
    """Return each close pair once, with ``mmsi1 < mmsi2`` and snapshot columns suffixed 1 and 2."""
    pairs = near_pairs(
        snapshots, radius_m, [*scope, "minute_s"], split_crowds=split_crowds
    )
    return pairs.filter("region1 = region2") if same_region else pairs


def both_directions(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions. ``lat`` and ``lon`` are the position of the row's ``mmsi1``."""
    per_vessel_cols = [name[:-1] for name in pairs.columns if name.endswith("1")]
    shared_cols = [name for name in pairs.columns if name[:-1] not in per_vessel_cols]

    def build_pair_struct(first: int, second: int) -> str:
        fields = (
            f"{name}{first} AS {name}1, {name}{second} AS {name}2"
            for name in per_vessel_cols
        )
        return f"struct({', '.join(fields)})"

    directed_pairs = pairs.selectExpr(
        *shared_cols,
        f"inline(array({build_pair_struct(1, 2)}, {build_pair_struct(2, 1)}))",
    )
    return directed_pairs.withColumnsRenamed({"lat1": "lat", "lon1": "lon"})


def proximity_pairs(
    snapshots: DataFrame,
    radius_m: float = CLOSE_RADIUS_M,
    same_region: bool = True,
    scope: Sequence[str] = (),
    split_crowds: bool = False,
) -> DataFrame:
    """Return close pairs in both directions as ``minute_s, lat, lon, mmsi1, mmsi2, distance_m``."""
    pairs = close_pairs(snapshots, radius_m, same_region, scope, split_crowds)
    return both_directions(pairs).selectExpr(*scope, *PAIR_COLUMNS)


def first_minute_aggs(*columns: str) -> list[str]:
    """Build aggregate expressions for ``minute_s`` and ``columns`` at a pair's earliest minute."""
    agg_exprs = (f"min_by({name}, minute_s) AS {name}" for name in columns)
    return ["min(minute_s) AS minute_s", *agg_exprs]


def distinct_pairs(pairs: DataFrame, batch_col: str = "batch_start_s") -> DataFrame:
    """Deduplicate ordered pairs within each ``batch_col`` value, keeping the earliest minute."""
    agg_exprs = first_minute_aggs("lat", "lon", "distance_m")
    return aggregate(pairs, [batch_col, "mmsi1", "mmsi2"], *agg_exprs).selectExpr(
        batch_col, *PAIR_COLUMNS
    )


def pairs_to_encounters(
    pairs: DataFrame, batch_col: str = "batch_start_s"
) -> DataFrame:
    """Aggregate :func:`close_pairs` output into encounters, then emit both directions."""
    agg_exprs = first_minute_aggs("lat1", "lon1", "lat2", "lon2", "distance_m")
    earliest_pairs = aggregate(pairs, [batch_col, "mmsi1", "mmsi2"], *agg_exprs)
    return both_directions(earliest_pairs).selectExpr(batch_col, *PAIR_COLUMNS)


def find_encounters(
    snapshots: DataFrame,
    radius_m: float = CLOSE_RADIUS_M,
    batch_minutes: int = clock.BATCH_MINUTES,
    same_region: bool = True,
    split_crowds: bool = False,
) -> DataFrame:
    """Find encounters in per-minute vessel snapshots."""
    pairs = close_pairs(snapshots, radius_m, same_region, split_crowds=split_crowds)
    return pairs_to_encounters(assign_batches(pairs, batch_minutes))


def snapshots_from_logs(lines: DataFrame) -> DataFrame:
    """Build per-minute vessel snapshots from raw logs."""
    return snapshot_per_minute(_reports_from_logs(lines))


def _reports_from_logs(lines: DataFrame, index: DataFrame | None = None) -> DataFrame:
    block_bounds_expr = "explode(array(first_line_no, last_line_no)) AS line_no"
    line_numbers = (
        lines if index is None else index.selectExpr("file", block_bounds_expr)
    )
    return with_arrival_key(decode_reports(lines, MOBILE_TYPES, index), line_numbers)


def detect_encounters(
    lines: DataFrame,
    radius_m: float = CLOSE_RADIUS_M,
    batch_minutes: int = clock.BATCH_MINUTES,
    same_region: bool = True,
) -> DataFrame:
    """Detect encounters in raw logs."""
    return find_encounters(
        snapshots_from_logs(lines), radius_m, batch_minutes, same_region
    )


def detect_encounters_by_file_batch(
    lines: DataFrame,
    labels: DataFrame | None = None,
    radius_m: float = CLOSE_RADIUS_M,
    split_crowds: bool = False,
    index: DataFrame | None = None,
) -> DataFrame:
    """Detect encounters in batches defined by log file rather than by timestamp.

    ``labels`` maps each ``file`` to a ``batch_label``; the default is 30 files per batch. A
    precomputed ``index`` from :func:`~nearwake.operators.quality.index_logs` saves two passes.
    """
    labels = label_file_batches(lines) if labels is None else labels
    reports = join_lookup(
        _reports_from_logs(lines, index), labels, ["file"], ["line_no"]
    )
    scope = ["batch_label"]
    snapshots = snapshot_per_minute(reports, scope=scope)
    pairs = close_pairs(snapshots, radius_m, scope=scope, split_crowds=split_crowds)
    return pairs_to_encounters(pairs, "batch_label")


def compare_encounters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return all rows in ``new`` plus those only in ``old``, with the change type in ``outcome``.

    The outcome is ``inserted``, ``deleted``, ``updated`` or ``unchanged``. A row is updated if its
    minute or either vessel's position differs; the second vessel's position is in the reversed pair.
    """
    values_expr = "struct(minute_s, lat, lon, distance_m)"
    joined = old.selectExpr(*BATCH_PAIR_KEYS, f"{values_expr} AS old").join(
        new.selectExpr(*BATCH_PAIR_KEYS, f"{values_expr} AS new"),
        BATCH_PAIR_KEYS,
        "full",
    )
    has_changed = (
        "old.minute_s != new.minute_s OR old.lat != new.lat OR old.lon != new.lon"
    )
    outcome_expr = f"""
        CASE WHEN old IS NULL THEN 'inserted'
             WHEN new IS NULL THEN 'deleted'
             WHEN bool_or({has_changed}) OVER ({UNORDERED_PAIR_WINDOW}) THEN 'updated'
             ELSE 'unchanged' END AS outcome"""
    return (
        joined.selectExpr(*BATCH_PAIR_KEYS, "coalesce(new, old) AS last", outcome_expr)
        .selectExpr("*", "last.*")
        .selectExpr("batch_start_s", *PAIR_COLUMNS, "outcome")
    )


def cross_region_encounters(
    snapshots: DataFrame, radius_m: float = CLOSE_RADIUS_M
) -> DataFrame:
    """Find encounters regardless of region; ``missed`` flags those the same-region filter drops."""
    pairs = assign_batches(
        both_directions(close_pairs(snapshots, radius_m, same_region=False))
    )
    return aggregate(
        pairs,
        BATCH_PAIR_KEYS,
        *first_minute_aggs("lat", "lon", "distance_m", "region1", "region2"),
        "bool_and(region1 != region2) AS missed",
    ).selectExpr("batch_start_s", *PAIR_COLUMNS, "region1", "region2", "missed")


def radius_sensitivity(
    snapshots: DataFrame, radii_m: Sequence[int] = (25, 50, 100, 200, 500)
) -> DataFrame:
    """Count close pairs, encounters and vessels for each radius using a single join."""
    radius_expr = (
        f"explode(array({', '.join(map(str, sorted(set(radii_m))))})) AS radius_m"
    )
    matches = (
        assign_batches(close_pairs(snapshots, max(radii_m)))
        .selectExpr(*BATCH_PAIR_KEYS, "distance_m", radius_expr)
        .filter("distance_m < radius_m")
    )
    vessel_encounters = aggregate(
        matches, ["radius_m", *BATCH_PAIR_KEYS], "count(*) AS n"
    ).selectExpr("radius_m", "n", "explode(array(mmsi1, mmsi2)) AS mmsi")
    vessel_counts = aggregate(
        vessel_encounters,
        ["radius_m", "mmsi"],
        "sum(n) AS n",
        "count(*) AS n_encounters",
    )
    all_radii = snapshots.sparkSession.sql(f"SELECT {radius_expr}")
    return aggregate(
        vessel_counts.unionByName(all_radii, allowMissingColumns=True),
        ["radius_m"],
        "coalesce(sum(n), 0) DIV 2 AS n_matches",
        "coalesce(sum(n_encounters), 0) AS n_encounters",
        "count(mmsi) AS n_vessels",
    )


def two_feed_encounters(lines: DataFrame, reports: DataFrame) -> DataFrame:
    """Detect encounters in the union of raw logs and a decoded feed, with logs taking precedence.

    ``in_logs`` and ``in_reports`` flag whether that feed alone contains the pair in that batch. The
    combined and individual feeds share one snapshot aggregation and one distance join.
    """
    log_reports = decode_reports(lines, MOBILE_TYPES)
    combined_reports = log_reports.selectExpr("*", "true AS logged").unionByName(
        reports.selectExpr(*log_reports.columns, "false AS logged")
    )
    first_position_expr = "min_by(struct(lat, lon), struct(file, line_no))"
    feed_positions = aggregate(
        bucket_minute(filter_usable(combined_reports)),
        ["minute_s", "mmsi"],
        f"{first_position_expr} FILTER (WHERE logged) AS logs",
        f"{first_position_expr} FILTER (WHERE NOT logged) AS reports",
    )
    unpivot_expr = "stack(2, logs, true, true, reports, false, logs IS NULL) AS (position, logged, in_pool)"
    snapshots = (
        feed_positions.selectExpr("minute_s", "mmsi", unpivot_expr)
        .filter("position IS NOT NULL")
        .selectExpr("minute_s", "mmsi", "position.*", "logged", "in_pool")
    )
    pairs = assign_batches(both_directions(close_pairs(assign_region(snapshots))))
    combined_aggs = (
        f"min_by({name}, minute_s) FILTER (WHERE in_pool1 AND in_pool2) AS {name}"
        for name in ("minute_s", "lat", "lon", "distance_m")
    )
    per_feed_aggs = (
        "bool_or(logged1 AND logged2) in_logs",
        "bool_or(NOT (logged1 OR logged2)) in_reports",
    )
    return (
        aggregate(pairs, BATCH_PAIR_KEYS, *combined_aggs, *per_feed_aggs)
        .filter("minute_s IS NOT NULL")
        .selectExpr("batch_start_s", *PAIR_COLUMNS, "in_logs", "in_reports")
    )


def time_tolerant_encounters(
    fixes: DataFrame, radius_m: float = CLOSE_RADIUS_M, within_s: int = 30
) -> DataFrame:
    """Summarise matches between moving fixes at most ``within_s`` apart, per batch and pair."""
    moving_fixes = filter_moving(fixes).selectExpr("mmsi", "rx_s", "lat", "lon")
    matches = near_pairs(moving_fixes, radius_m, within_s=within_s)
    with_match_time = matches.withColumn("match_s", F.least("rx_s1", "rx_s2"))
    return aggregate(
        assign_batches(with_match_time, time="match_s"),
        BATCH_PAIR_KEYS,
        "count(*) AS n_matches",
        "min(match_s) AS first_s",
        "max(match_s) AS last_s",
        "min(distance_m) AS min_distance_m",
    )


def interpolated_encounters(
    fixes: DataFrame, radius_m: float = CLOSE_RADIUS_M
) -> DataFrame:
    """Find encounters (``mmsi1 < mmsi2``) in tracks resampled to whole minutes, ignoring regions."""
    pairs = near_pairs(
        resample_tracks(fixes), radius_m, ["minute_s"], same_position=True
    )
    return distinct_pairs(
        assign_batches(pairs.withColumnsRenamed({"lat1": "lat", "lon1": "lon"}))
    )
