"""Find vessels with similar routes, regardless of when they sailed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions import geo
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable
from nearwake.workspace import materialize

VESSELS_PER_SLICE = 500
# Tolerance on the filter bounds below, so floating-point rounding cannot prune a valid pair.
_EPSILON = "1e-9D"


def similar_routes(
    snapshots: DataFrame, min_jaccard: float = 0.5, min_cells: int = 5
) -> DataFrame:
    """Return all vessel pairs whose sets of 0.01-degree cells have a Jaccard index >= ``min_jaccard``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008), which has no false negatives. With each
    route's cells sorted by ascending frequency, similar routes must share a cell in their prefixes,
    so frequent cells, which would match almost every pair, rarely generate candidates. Hot cells
    are salted across tasks in proportion to their vessel count. A route has at most one cell per
    minute.
    """
    with_cell = snapshots.withColumns(geo.grid_cell())
    cell_id = "shiftleft(CAST(cell_y AS BIGINT), 32) + cell_x AS cell"
    vessel_cells = materialize(with_cell.selectExpr("mmsi", cell_id).distinct())
    cell_frequencies = aggregate(vessel_cells, ["cell"], "count(*) AS crowd")
    routes = materialize(
        SaltedTable(vessel_cells, ["cell"], ["mmsi"])
        .join(cell_frequencies)
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY mmsi) AS size",
            "row_number() OVER (PARTITION BY mmsi ORDER BY crowd DESC, cell) AS cells_left",
        )
        .filter(f"size >= {min_cells} AND crowd > 1")
    )

    def select_join_side(side: str, *columns: str) -> DataFrame:
        return routes.selectExpr(
            "cell", *(f"{column} AS {side}_{column}" for column in columns)
        )

    min_overlap_ratio = min_jaccard / (1 + min_jaccard)
    short_prefixes = (
        select_join_side("short", "mmsi", "size", "cells_left", "crowd")
        .filter(
            f"short_cells_left + {_EPSILON} >= {2 * min_overlap_ratio}D * short_size"
        )
        .selectExpr(
            "*", f"explode(sequence(0L, short_crowd DIV {VESSELS_PER_SLICE})) AS slice"
        )
    )
    long_prefixes = (
        select_join_side("long", "mmsi", "size", "cells_left", "crowd")
        .filter(f"long_cells_left + {_EPSILON} >= {min_jaccard}D * long_size")
        .selectExpr(
            "*",
            f"pmod(xxhash64(long_mmsi), long_crowd DIV {VESSELS_PER_SLICE} + 1) slice",
        )
    )
    candidates = (
        long_prefixes.join(short_prefixes, ["cell", "slice"])
        .filter(
            "short_size < long_size OR short_size = long_size AND short_mmsi < long_mmsi"
        )
        .selectExpr("*", "short_size + long_size AS sizes")
        .filter(
            f"least(short_cells_left, long_cells_left) + {_EPSILON} >= {min_overlap_ratio}D * sizes"
        )
        .select("short_mmsi", "long_mmsi", "sizes")
        .distinct()
    )
    shared_cells = candidates.join(
        select_join_side("short", "mmsi"), "short_mmsi"
    ).join(select_join_side("long", "mmsi"), ["long_mmsi", "cell"])
    return (
        aggregate(shared_cells, candidates.columns, "count(*) AS n_shared")
        .selectExpr(
            "least(short_mmsi, long_mmsi) AS mmsi1",
            "greatest(short_mmsi, long_mmsi) AS mmsi2",
            "n_shared",
            "n_shared / (sizes - n_shared) AS jaccard",
        )
        .filter(f"jaccard >= {min_jaccard}D")
    )
