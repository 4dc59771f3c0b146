"""Analyses of saved encounters.

A *meeting* is a distinct combination of a batch and an unordered pair of different vessels, so
pair order and duplicate rows do not affect meeting counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions import clock, geo
from nearwake.operators.components import connected_components
from nearwake.operators.encounters import (
    CLOSE_RADIUS_M,
    PAIR_COLUMNS,
    BATCH_PAIR_KEYS,
    UNORDERED_PAIR_WINDOW,
)
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.reports import assign_region
from nearwake.workspace import materialize

MEETINGS_SCHEMA = "batch_start_s bigint, mmsi1 bigint, mmsi2 bigint"
PAIR_HISTORY_SCHEMA = "mmsi1 bigint, mmsi2 bigint, n_batches bigint, first_batch_s bigint, last_batch_s bigint"
PAIR_KEYS = ["mmsi1", "mmsi2"]

_UNORDERED_PAIR_EXPRS = (
    "least(mmsi1, mmsi2) AS mmsi1",
    "greatest(mmsi1, mmsi2) AS mmsi2",
)

# Cell IDs are row-major. The row stride is wider than the globe, so no row wraps into the next.
_CELLS_PER_ROW = 100_000


def distinct_meetings(encounters: DataFrame) -> DataFrame:
    """Deduplicate encounters to one row per ``batch_start_s`` and pair, with ``mmsi1 < mmsi2``."""
    non_self_pairs = encounters.filter("mmsi1 != mmsi2")
    return non_self_pairs.selectExpr("batch_start_s", *_UNORDERED_PAIR_EXPRS).distinct()


def pair_history(encounters: DataFrame) -> DataFrame:
    """Return the batch count and the first and last batch for each unordered pair."""
    return aggregate(
        distinct_meetings(encounters),
        PAIR_KEYS,
        "count(*) AS n_batches",
        "min(batch_start_s) AS first_batch_s",
        "max(batch_start_s) AS last_batch_s",
    )


def compact_saved_encounters(encounters: DataFrame) -> DataFrame:
    """Deduplicate by batch and ordered pair, adding a row count and a validation ``verdict``.

    Keeps the first row ordered by minute, distance and position, with nulls last.
    """
    measures = ["distance_m", "lat", "lon"]
    nulls_last = ", ".join(f"coalesce({name}, double('inf'))" for name in measures)
    deduplicated = aggregate(
        encounters,
        BATCH_PAIR_KEYS,
        f"min_by(struct(minute_s, {', '.join(measures)}), struct(minute_s, {nulls_last})) AS kept",
        "count(*) AS n_rows",
    ).selectExpr(*BATCH_PAIR_KEYS, "kept.*", "n_rows")
    verdict = f"""
        CASE WHEN mmsi1 = mmsi2 THEN 'self_pair'
             WHEN valid IS NOT TRUE THEN 'bad_position'
             WHEN (distance_m > 0 AND distance_m < {CLOSE_RADIUS_M}) IS NOT TRUE THEN 'bad_distance'
             WHEN minute_s < batch_start_s OR minute_s >= batch_start_s + {clock.BATCH_S}
                 THEN 'outside_batch'
             WHEN count(*) OVER ({UNORDERED_PAIR_WINDOW}) = 1 THEN 'no_mirror'
             ELSE 'ok' END AS verdict"""
    flagged = deduplicated.withColumn("valid", geo.is_valid_position())
    return flagged.selectExpr("batch_start_s", *PAIR_COLUMNS, "n_rows", verdict)


def top_vessels_per_region(encounters: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's top vessels by distinct partners, attributing each row to ``mmsi1``."""
    vessel_counts = aggregate(
        assign_region(_filter_valid_encounters(encounters))
        .selectExpr("region", *BATCH_PAIR_KEYS)
        .distinct(),
        ["region", "mmsi1"],
        "count(DISTINCT mmsi2) AS n_partners",
        "count(*) AS n_meetings",
    )
    # Spark pushes the rank limit down into each task, before the shuffle by region.
    rank_order = "n_partners DESC, n_meetings DESC, mmsi1"
    rank = f"row_number() OVER (PARTITION BY region ORDER BY {rank_order})"
    return vessel_counts.selectExpr(
        "region", f"{rank} AS rank_no", "mmsi1 AS mmsi", "n_partners", "n_meetings"
    ).filter(f"rank_no <= {top_n}")


def recurring_pairs(encounters: DataFrame, min_days: int = 3) -> DataFrame:
    """Return pairs that met on at least ``min_days`` UTC days, with their longest daily streak."""
    daily = aggregate(
        distinct_meetings(encounters).withColumn(
            "day_s", clock.floor_to_period("batch_start_s", clock.DAY_S)
        ),
        [*PAIR_KEYS, "day_s"],
        "count(*) AS n_meetings",
        "min(batch_start_s) AS first_batch_s",
        "max(batch_start_s) AS last_batch_s",
    )
    day_no = (
        "CAST(row_number() OVER (PARTITION BY mmsi1, mmsi2 ORDER BY day_s) AS BIGINT)"
    )
    streaks = daily.selectExpr(
        "*", f"day_s - {clock.DAY_S} * {day_no} AS streak"
    ).selectExpr(
        "*", "count(*) OVER (PARTITION BY mmsi1, mmsi2, streak) AS streak_days"
    )
    return aggregate(
        streaks,
        PAIR_KEYS,
        "sum(n_meetings) AS n_meetings",
        "count(*) AS n_days",
        "min(first_batch_s) AS first_batch_s",
        "max(last_batch_s) AS last_batch_s",
        "max(streak_days) AS longest_streak",
    ).filter(f"n_days >= {min_days}")


def encounter_hotspots(encounters: DataFrame, min_meetings: int = 3) -> DataFrame:
    """Cluster adjacent 0.01-degree grid cells that each have at least ``min_meetings`` meetings.

    Each cluster is identified by its southernmost cell, with ties going to the westernmost.
    """
    stride = _CELLS_PER_ROW
    half_stride = _CELLS_PER_ROW // 2
    cell_encounters = (
        _filter_valid_encounters(encounters)
        .withColumns(geo.grid_cell())
        .selectExpr(
            f"cell_y * {stride}L + cell_x AS node",
            "batch_start_s",
            *_UNORDERED_PAIR_EXPRS,
            "lat",
            "lon",
        )
    )
    meeting_count_expr = "count(DISTINCT batch_start_s, mmsi1, mmsi2) AS n_meetings"
    dense_cells = materialize(
        aggregate(cell_encounters, ["node"], meeting_count_expr)
        .filter(f"n_meetings >= {min_meetings}")
        .select("node")
    )
    neighbour_ids = ", ".join(
        f"node + {offset}" for offset in (0, 1, stride - 1, stride, stride + 1)
    )
    edges = dense_cells.selectExpr(
        "node AS origin", f"explode(array({neighbour_ids})) AS node"
    ).join(dense_cells, "node")
    clusters = connected_components(edges, "origin", "node")
    clustered = join_lookup(cell_encounters, clusters, ["node"], BATCH_PAIR_KEYS)
    cluster_stats = aggregate(
        clustered.selectExpr("*", "explode(array(mmsi1, mmsi2)) AS mmsi"),
        ["component"],
        "count(DISTINCT node) AS n_cells",
        meeting_count_expr,
        "count(DISTINCT mmsi) AS n_vessels",
        *(
            f"{agg}({axis}) AS {agg}_{axis}"
            for axis in ("lat", "lon")
            for agg in ("min", "max")
        ),
    )
    return cluster_stats.selectExpr(
        f"CAST(floor((component + {half_stride}) / {stride}) AS INT) AS cell_y",
        f"CAST(pmod(component + {half_stride}, {stride}) - {half_stride} AS INT) AS cell_x",
        "* EXCEPT (component)",
    )


def _filter_valid_encounters(encounters: DataFrame) -> DataFrame:
    return encounters.filter("mmsi1 != mmsi2").filter(geo.is_valid_position())
