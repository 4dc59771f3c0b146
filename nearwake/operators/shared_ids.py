"""Disambiguate vessels that transmit under the same MMSI.

Each report of a shared MMSI is linked to the later report that best matches its speed and course,
provided the best match is mutual. Later passes widen the search and relax the fit threshold, but
only for unlinked endpoints, so high-confidence links are made first and wide searches stay cheap.
Each resulting chain represents one physical vessel.

Two reports are compared only if their dead-reckoned positions are close at the midpoint of their
timestamps. This keeps the search radius independent of vessel speed and gap length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo, motion, payload
from nearwake.operators import reports as report_steps
from nearwake.operators.components import connected_components
from nearwake.operators.encounters import CLOSE_RADIUS_M, first_minute_aggs
from nearwake.operators.frames import (
    aggregate,
    empty_frame,
    evaluate_once,
    first_per_key,
)
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.operators.proximity import near_pairs
from nearwake.operators.tracks import shared_mmsi_suspects
from nearwake.schemas import ARRIVAL_ORDER
from nearwake.workspace import ScratchSpace, materialize

# Thresholds for each pass: (maximum gap in seconds, maximum dead-reckoning error in metres,
# maximum misfit).
LINKING_PASSES = ((90, 200, 1), (600, 600, 1), (600, 6000, 10))
# Reports are extrapolated onto a common time grid with this many ticks per maximum gap.
TICKS_PER_GAP = 4

# A step's misfit is its dead-reckoning error divided by the expected error: position noise, one
# second of travel for timestamp rounding, and drift and turns that grow with the gap.
_EXPECTED_POSITION_ERROR_M = "15 + speed + gap_s * (0.1D + 0.05D * speed)"
_EXPECTED_VELOCITY_CHANGE = "0.5D + 0.1D * speed"
# Negative log-likelihood of a step, with heavy tails to allow for manoeuvres.
_LINK_COST_EXPR = "3 * log1p(pow(misfit, 2)) + log1p(pow(swerve, 2)) + gap_s / 20"

_POINT_COLUMNS = ["mmsi", "class_b", "rx_s", "lat", "lon", "sog", "cog"]


def split_shared_mmsi(reports: DataFrame) -> DataFrame:
    """Return deduplicated fix reports of shared MMSIs, with a ``track_no`` per physical vessel.

    Each MMSI's tracks are numbered from 1 by start time, and ``n_track_points`` is their size. An
    outlier position forms its own track, and a gap of over ten minutes starts a new one.
    """
    suspects = shared_mmsi_suspects(report_steps.fix_per_second(reports)).select("mmsi")
    fix_reports = report_steps.filter_fix_reports(reports)
    shared_reports = materialize(
        join_lookup(fix_reports, suspects, ["mmsi"], ARRIVAL_ORDER, "left_semi")
        .withColumn("class_b", F.expr(payload.is_type(payload.CLASS_B_TYPES)))
        .selectExpr(*ARRIVAL_ORDER, *_POINT_COLUMNS, "utc_second")
        .distinct()
        .transform(_with_broadcast_id)
    )
    points = materialize(
        first_per_key(
            shared_reports, ["node"], ["rx_s", *ARRIVAL_ORDER], _POINT_COLUMNS
        )
    )
    links = _link_points(points)
    chained_points = materialize(
        points.join(
            connected_components(links, "earlier", "later"), "node", "left"
        ).selectExpr("node", *_POINT_COLUMNS, "coalesce(component, node) AS chain")
    )
    chains = aggregate(
        chained_points,
        ["mmsi", "chain"],
        "min(rx_s) AS start_s",
        "count(*) AS n_track_points",
    )
    tracks = window_over_ranges(
        chains, ["mmsi"], ["start_s", "chain"], track_no=running_sum("1")
    )
    labelled_reports = shared_reports.join(
        chained_points.select("node", "chain"), "node"
    ).join(tracks, ["mmsi", "chain"])
    return labelled_reports.selectExpr(
        *ARRIVAL_ORDER,
        "mmsi",
        "track_no",
        "n_track_points",
        "rx_s",
        "lat",
        "lon",
        "sog",
    )


def shared_mmsi_encounters(
    reports: DataFrame, radius_m: float = CLOSE_RADIUS_M
) -> DataFrame:
    """Find encounters involving a shared MMSI, with one row per vessel pair and batch.

    Standard detection keeps one position per MMSI and minute, so it misses most of these. Here a
    vessel is keyed by MMSI and ``track_no``, which is 0 for an unshared MMSI. Tracks of any length
    are included; use ``n_track_points1`` and ``n_track_points2`` to identify isolated reports.
    """
    tracks = split_shared_mmsi(reports).select(
        *ARRIVAL_ORDER, "track_no", "n_track_points"
    )
    vessel_reports = (
        report_steps.bucket_minute(report_steps.filter_usable(reports))
        .join(tracks, list(ARRIVAL_ORDER), "left")
        .selectExpr("*", "struct(mmsi, coalesce(track_no, 0) AS track_no) AS vessel")
    )
    value_columns = ["lat", "lon", "n_track_points"]
    snapshots = first_per_key(
        vessel_reports, ["minute_s", "vessel"], ARRIVAL_ORDER, value_columns
    )
    pairs = near_pairs(
        report_steps.assign_region(snapshots), radius_m, ["minute_s"], identity="vessel"
    ).filter("region1 = region2 AND vessel1.track_no + vessel2.track_no > 0")
    return aggregate(
        report_steps.assign_batches(pairs),
        ["batch_start_s", "vessel1", "vessel2"],
        *first_minute_aggs(
            "lat1", "lon1", "distance_m", "n_track_points1", "n_track_points2"
        ),
    ).selectExpr(
        "batch_start_s",
        "minute_s",
        "lat1 AS lat",
        "lon1 AS lon",
        *(
            f"vessel{n}.{name} AS {name}{n}"
            for n in (1, 2)
            for name in ("mmsi", "track_no")
        ),
        "distance_m",
        "n_track_points1",
        "n_track_points2",
    )


def _with_broadcast_id(shared: DataFrame) -> DataFrame:
    """Add ``node``, an ID shared by all duplicates of a broadcast, even those received later."""
    sent_s = "IF(utc_second BETWEEN 0 AND 59, rx_s + 10 - pmod(rx_s + 10 - utc_second, 60), rx_s)"
    return shared.selectExpr("*", f"xxhash64(mmsi, lat, lon, {sent_s}) AS node")


def _candidates(points: DataFrame, max_gap_s: int, max_error_m: float) -> DataFrame:
    """Pair chain tails with later heads that are close when extrapolated to their midpoint tick."""
    tick_s = max_gap_s / TICKS_PER_GAP

    def round_to_tick(time_expr: str) -> str:
        return f"floor(({time_expr}) / {tick_s}D + 0.5D)"

    has_velocity = motion.has_velocity()
    velocity_columns = {
        name: F.when(has_velocity, value) for name, value in motion.velocity().items()
    }
    first_tick = round_to_tick(f"rx_s - IF(is_head, {max_gap_s / 2}D, 0)")
    last_tick = round_to_tick(f"rx_s + IF(is_tail, {max_gap_s / 2}D, 0)")
    velocity_to_degrees = f"(tick * {tick_s}D - rx_s) / {geo.METRES_PER_DEGREE}D"
    extrapolated_points = (
        points.withColumns(velocity_columns)
        .selectExpr("*", f"explode(sequence({first_tick}, {last_tick})) AS tick")
        .selectExpr(
            "* EXCEPT (sog, cog, lat, lon)",
            "lat AS fix_lat",
            "lon AS fix_lon",
            f"greatest(-90, least(90, lat + coalesce(v_north, 0) * {velocity_to_degrees})) AS lat",
            f"lon + coalesce(v_east, 0) * {velocity_to_degrees} / cos(radians(lat)) AS lon",
        )
    )
    join_keys = ["mmsi", "class_b", "tick"]
    return (
        near_pairs(
            extrapolated_points,
            max_error_m,
            join_keys,
            identity="node",
            same_position=True,
        )
        .filter(
            f"tick = {round_to_tick('rx_s1 / 2 + rx_s2 / 2')} AND abs(rx_s2 - rx_s1) <= {max_gap_s}"
        )
        .filter("IF(rx_s2 >= rx_s1, is_tail1 AND is_head2, is_tail2 AND is_head1)")
    )


def _find_candidate_steps(
    points: DataFrame, max_gap_s: int, max_error_m: float
) -> DataFrame:
    """Find and score the ``earlier``/``later`` pairs that could come from one transponder."""
    velocity_columns = ("v_north", "v_east")
    position_error = (
        "hypot(north_m - v_north * (rx_s2 - rx_s1), east_m - v_east * (rx_s2 - rx_s1))"
    )
    velocity_change = "coalesce(hypot(v_north2 - v_north1, v_east2 - v_east1), 0)"
    steps = (
        _candidates(points, max_gap_s, max_error_m)
        .withColumns(geo.plane_offset("fix_lat1", "fix_lon1", "fix_lat2", "fix_lon2"))
        .selectExpr(
            "*",
            *(
                f"coalesce(({v}1 + {v}2) / 2, {v}1, {v}2, 0) AS {v}"
                for v in velocity_columns
            ),
        )
        .selectExpr(
            "*", "abs(rx_s2 - rx_s1) AS gap_s", "hypot(v_north, v_east) AS speed"
        )
        .selectExpr(
            "IF(rx_s2 >= rx_s1, node1, node2) AS earlier",
            "IF(rx_s2 >= rx_s1, node2, node1) AS later",
            "gap_s",
            f"{position_error} / ({_EXPECTED_POSITION_ERROR_M}) AS misfit",
            f"{velocity_change} / ({_EXPECTED_VELOCITY_CHANGE}) AS swerve",
        )
    )
    return evaluate_once(steps, "misfit")


def _link_points(points: DataFrame) -> DataFrame:
    """Select low-cost links so that each point has at most one predecessor and one successor."""
    endpoints = {"earlier": "later", "later": "earlier"}
    is_mutual_best = " AND ".join(
        f"row_number() OVER (PARTITION BY {endpoint} ORDER BY cost, {opposite}) = 1"
        for endpoint, opposite in endpoints.items()
    )
    links = empty_frame(points.sparkSession, "earlier bigint, later bigint")
    scratch = ScratchSpace()
    for max_gap_s, max_error_m, max_misfit in LINKING_PASSES:
        linked_nodes = aggregate(
            links.selectExpr("stack(2, earlier, true, later, false) AS (node, onward)"),
            ["node"],
            "NOT bool_or(onward) AS is_tail",
            "bool_and(onward) AS is_head",
        )
        chain_endpoints = (
            points.join(linked_nodes, "node", "left")
            .fillna(True)
            .filter("is_head OR is_tail")
        )
        valid_steps = _find_candidate_steps(
            chain_endpoints, max_gap_s, max_error_m
        ).filter(f"misfit <= {max_misfit}")
        scored_steps = valid_steps.selectExpr(*endpoints, f"{_LINK_COST_EXPR} AS cost")
        new_links = (
            scored_steps.selectExpr(*endpoints, f"{is_mutual_best} AS mutual")
            .filter("mutual")
            .drop("mutual")
        )
        links = scratch.supersede(links, links.unionByName(new_links))
    return links
