"""Daily vessel activity and harbour calls, enriched with encounter counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, geo
from nearwake.functions.clock import DAY_S
from nearwake.operators.approaches import find_harbour_cells
from nearwake.operators.components import connected_components
from nearwake.operators.encounters import both_directions
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import (
    last_non_null,
    window_over_blocks,
    lag_value,
    running_sum,
)
from nearwake.operators.tracks import window_over_track, with_steps
from nearwake.workspace import materialize

_CELL_KEYS = ["cell_y", "cell_x"]
# Cell ids are row-major. The row stride exceeds the globe's width, so no row wraps into the next.
_CELLS_PER_ROW = 100_000


def daily_activity(
    fixes: DataFrame, encounters: DataFrame, max_step_s: int = 600
) -> DataFrame:
    """Aggregate seconds by step kind, distance and encounters per vessel and UTC day with a fix.

    A step is ``unknown`` if it exceeds ``max_step_s`` or is a position jump. Otherwise it is
    ``moving`` or ``still``, based on its starting speed. A step that crosses midnight is prorated
    by time between its first and last day.
    """
    kind_expr = f"""
        CASE WHEN step_s > {max_step_s} OR is_jump THEN 'unknown'
             WHEN before.sog > 0 THEN 'moving'
             ELSE 'still' END AS kind"""
    end_day_values = "day_s, 1, rx_s - greatest(coalesce(before.rx_s, rx_s), day_s)"
    start_day_values = (
        f"nullif(from_day_s, day_s), 0, from_day_s + {DAY_S} - before.rx_s"
    )
    prorated_steps = (
        with_steps(fixes)
        .withColumn("from_day_s", clock.floor_to_period("before.rx_s", DAY_S))
        .selectExpr(
            "mmsi",
            kind_expr,
            "step_m / step_s AS speed",
            f"stack(2, {end_day_values}, {start_day_values}) AS (day_s, n_fixes, seconds)",
        )
    )
    daily_totals = aggregate(
        prorated_steps.filter("day_s IS NOT NULL"),
        ["mmsi", "day_s"],
        "sum(n_fixes) AS n_fixes",
        *(
            f"sum(IF(kind = '{k}', seconds, 0)) AS {k}_s"
            for k in ("moving", "still", "unknown")
        ),
        "sum(IF(kind = 'moving', speed * seconds, 0)) AS sailed_m",
    )
    join_keys = {
        "mmsi": F.col("mmsi1"),
        "day_s": clock.floor_to_period("minute_s", DAY_S),
    }
    encounter_counts = aggregate(
        encounters.withColumns(join_keys),
        list(join_keys),
        "count(*) AS n_encounters",
        "count(DISTINCT mmsi2) AS n_partners",
    )
    return daily_totals.join(encounter_counts, list(join_keys), "left").fillna(
        0, ["n_encounters", "n_partners"]
    )


def harbour_calls(
    fixes: DataFrame, pairs: DataFrame, max_gap_s: int = 1800
) -> DataFrame:
    """Return harbour visits in which the vessel moored, with a count of vessels recently met at sea.

    A harbour is a connected component of the cells from :func:`find_harbour_cells`, identified by
    its lowest-numbered mooring cell. A visit ends when the vessel has no fix there for more than
    ``max_gap_s``. ``n_met_at_sea`` counts its distinct partners in close ``pairs`` outside harbours
    during the preceding 24 hours.
    """
    harbour_cells = materialize(_label_harbour_cells(fixes))
    harbour_fixes = join_lookup(
        fixes.withColumns(geo.grid_cell()), harbour_cells, _CELL_KEYS, ["mmsi", "rx_s"]
    )
    visit_keys = ["mmsi", "harbour"]
    with_day = harbour_fixes.withColumn("day_s", clock.floor_to_period("rx_s", DAY_S))
    with_lag = window_over_blocks(
        with_day, visit_keys, "day_s", ["rx_s"], before_s=lag_value("rx_s")
    )
    visit_start = last_non_null(f"IF(rx_s - before_s <= {max_gap_s}, NULL, rx_s)")
    visits = aggregate(
        window_over_blocks(
            with_lag, visit_keys, "day_s", ["rx_s"], start_s=visit_start
        ),
        [*visit_keys, "start_s"],
        "max(rx_s) AS end_s",
        "count(*) AS n_fixes",
        "bool_or(sog = 0) AS moored",
    )
    calls = visits.filter("moored").selectExpr(
        "mmsi", "start_s AS rx_s", "struct(*) AS call"
    )
    pairs_at_sea = join_lookup(
        both_directions(pairs).withColumns(geo.grid_cell()),
        harbour_cells,
        _CELL_KEYS,
        ["mmsi2"],
        "left_anti",
    )
    events = aggregate(
        _partner_window_deltas(pairs_at_sea).unionByName(
            calls, allowMissingColumns=True
        ),
        ["mmsi", "rx_s"],
        "sum(change) AS change",
        "max(call) AS call",
    )
    with_partner_counts = window_over_track(
        materialize(events), n_met_at_sea=running_sum("change")
    )
    # A harbour's lowest cell id is the south-west neighbour of its lowest-numbered mooring cell.
    grid_row = f"int(round(call.harbour / {_CELLS_PER_ROW}))"
    return with_partner_counts.filter("call IS NOT NULL").selectExpr(
        "mmsi",
        "call.start_s",
        "call.end_s",
        f"{grid_row} + 1 AS cell_y",
        f"int(call.harbour - {grid_row} * {_CELLS_PER_ROW}L) + 1 AS cell_x",
        "call.n_fixes",
        "n_met_at_sea",
    )


def _label_harbour_cells(fixes: DataFrame) -> DataFrame:
    """Label each harbour cell with ``harbour``, the lowest cell id in its connected component."""
    cell_id = f"cell_y * {_CELLS_PER_ROW}L + cell_x AS node"
    cells = materialize(find_harbour_cells(fixes).distinct().selectExpr("*", cell_id))
    offsets = (0, 1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    neighbour_ids = ", ".join(f"node + {offset}" for offset in offsets)
    edges = cells.selectExpr(
        "node AS origin", f"explode(array({neighbour_ids})) AS node"
    )
    components = connected_components(
        edges.join(cells, "node", "left_semi"), "origin", "node"
    )
    return cells.join(components, "node").selectExpr(
        *_CELL_KEYS, "component AS harbour"
    )


def _partner_window_deltas(pairs: DataFrame) -> DataFrame:
    """Return the times when a partner enters (1) or leaves (-1) a vessel's rolling 24-hour window."""
    window = "OVER (PARTITION BY mmsi1, mmsi2 ORDER BY minute_s)"
    deltas = pairs.selectExpr(
        "mmsi1 AS mmsi",
        "minute_s + 1 AS from_s",
        f"IF(minute_s - lag(minute_s) {window} <= {DAY_S}, 0, 1) AS enters",
        f"IF(lead(minute_s) {window} - minute_s <= {DAY_S}, 0, -1) AS leaves",
    )
    unpivot_expr = (
        f"stack(2, from_s, enters, from_s + {DAY_S}, leaves) AS (rx_s, change)"
    )
    return deltas.selectExpr("mmsi", unpivot_expr).filter("change != 0")
