"""Learn shipping lanes from grid cells where many vessels follow the same course.

A *flow* is a cell's dominant course: a peak in its histogram of vessels by course that is well
above the background traffic. Cells with two-way or crossing traffic have several. Flows with
similar courses are linked if their cells are adjacent or one lies shortly ahead of the other, and
a sufficiently large connected component is a *lane*. Lanes are one-way, and strongly curved ones
are split into legs, so each has an axis along which its centre line can be computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo, motion
from nearwake.operators.components import connected_components
from nearwake.operators.encounters import (
    BATCH_PAIR_KEYS,
    first_minute_aggs,
    close_pairs,
)
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.reports import assign_batches
from nearwake.outcome import Outcome
from nearwake.sources.tables import write_table
from nearwake.workspace import materialize

CELLS_PER_DEGREE = 25
N_SECTORS = 24
MIN_SOG = 4
MAX_SOG = 45
MAX_TURN_DEG = 20
POINT_SPACING_M = 4000
# Background traffic is measured in a square of this many cells per side and at these offsets abeam.
CELLS_PER_AREA = 12
CELLS_ABEAM = (-4, -3, -2, 2, 3, 4)
# A lane continues across a low-traffic gap if it resumes within this many cells.
CELLS_AHEAD = 4

_CELL_COLUMNS = ["cell_y", "cell_x"]
# A lane is curved if the mean resultant length of its flow directions is below this threshold.
_MIN_STRAIGHTNESS = 0.9
_LEG_SECTOR_DEG = 45
# Each point's variance is shrunk towards its lane's pooled variance, weighted as this many passages.
_PRIOR_PASSAGES = 3
_FIX_ERROR_M = 10


def learn_shipping_lanes(
    snapshots: DataFrame, model_path: str, min_vessels: int = 3, min_cells: int = 5
) -> Outcome:
    """Learn the lanes, save their ``cells`` and ``centre_lines``, and return the centre lines.

    A centre line has one row per ``lane_id`` and ``point_no``, numbered in the direction of travel,
    with the local course, speed and vessel count and a ``width_m`` of four cross-track standard
    deviations. ``lane_vessels`` counts the vessels in the whole lane. A flow must exceed the
    background traffic threshold by at least ``min_vessels``. Requires ``sog`` and ``cog``.
    """
    passages = materialize(_aggregate_passages(snapshots))
    flows = materialize(_detect_flows(passages, min_vessels))
    cells = write_table(_find_lane_cells(flows, min_cells), f"{model_path}/cells")
    centre_lines = _compute_centre_lines(
        _with_lane(passages, cells, "inner").filter("in_lane"), cells
    )
    return Outcome(write_table(centre_lines, f"{model_path}/centre_lines"))


def encounters_by_lane(snapshots: DataFrame, model_path: str) -> DataFrame:
    """Return each encounter (``mmsi1 < mmsi2``) with the saved lanes its vessels were following.

    ``off_lane`` is true if neither vessel was in a lane's cell and on that lane's course.
    """
    cells = snapshots.sparkSession.read.parquet(f"{model_path}/cells")
    vessel_cols = [f"{name}{side}" for side in (1, 2) for name in ("lat", "lon", "cog")]
    pairs = assign_batches(close_pairs(snapshots))
    encounters = aggregate(pairs, BATCH_PAIR_KEYS, *first_minute_aggs(*vessel_cols))
    unpivoted = encounters.selectExpr(
        *BATCH_PAIR_KEYS,
        "minute_s",
        "stack(2, mmsi1, lat1, lon1, cog1, mmsi2, lat2, lon2, cog2) AS (mmsi, lat, lon, cog)",
    ).withColumns(geo.grid_cell(per_degree=CELLS_PER_DEGREE))
    return aggregate(
        _with_lane(unpivoted, cells, "left"),
        [*BATCH_PAIR_KEYS, "minute_s"],
        *(f"min_by({axis}, mmsi) AS {axis}" for axis in ("lat", "lon")),
        *(
            f"min(IF(in_lane AND mmsi = mmsi{side}, lane_id, NULL)) AS lane_id{side}"
            for side in (1, 2)
        ),
    ).selectExpr("*", "coalesce(lane_id1, lane_id2) IS NULL AS off_lane")


def _mean_course(course: str) -> str:
    return f"pmod(degrees(atan2(avg(sin(radians({course}))), avg(cos(radians({course}))))), 360)"


def _aggregate_passages(snapshots: DataFrame) -> DataFrame:
    """Aggregate to one row per moving vessel, cell and course sector.

    This keeps slow vessels from being overweighted.
    """
    under_way = snapshots.filter(f"sog BETWEEN {MIN_SOG} AND {MAX_SOG}").filter(
        motion.has_course()
    )
    with_cells = under_way.withColumns(geo.grid_cell(per_degree=CELLS_PER_DEGREE))
    return aggregate(
        with_cells.selectExpr(
            "*", f"CAST(floor(cog * {N_SECTORS} / 360) AS INT) AS sector"
        ),
        [*_CELL_COLUMNS, "sector", "mmsi"],
        *(f"avg({name}) AS {name}" for name in ("lat", "lon", "sog", "cog")),
    )


def _offset_cell(bearing: str, steps: str) -> tuple[str, str]:
    """Return SQL for the grid row and column ``steps`` cells away along ``bearing``."""
    north = (
        f"cos(radians({bearing})) * cos(radians((cell_y + 0.5D) / {CELLS_PER_DEGREE}))"
    )
    east = f"sin(radians({bearing}))"
    scale = f"{steps} / greatest(abs({north}), abs({east}))"
    return (
        f"cell_y + int(round({north} * {scale}))",
        f"cell_x + int(round({east} * {scale}))",
    )


def _wrap_cell_x(x_expr: str) -> str:
    half_width = 180 * CELLS_PER_DEGREE
    return f"pmod({x_expr} + {half_width}, {2 * half_width}) - {half_width}"


def _with_background_traffic(counts: DataFrame) -> DataFrame:
    """Add ``background``, the expected vessel count for a cell and course if there were no lane.

    This is the greater of two estimates: the traffic on the same course in the cells abeam, and the
    area's median traffic across course sectors, per occupied cell. The median is used because lanes
    occupy few of an area's sectors.
    """
    area_cols = {
        f"area_{axis}": F.floor(F.col(axis) / CELLS_PER_AREA) for axis in _CELL_COLUMNS
    }
    with_area = counts.withColumns(area_cols)
    sector_counts = aggregate(with_area, [*area_cols, "sector"], "sum(n_vessels) AS n")
    median_expr = f"coalesce(get(sort_array(collect_list(n), false), {N_SECTORS // 2}), 0) AS usual"
    cell_counts = aggregate(
        with_area, list(area_cols), "count(DISTINCT cell_y, cell_x) AS n_sailed"
    )
    area_stats = aggregate(sector_counts, list(area_cols), median_expr).join(
        cell_counts, list(area_cols)
    )

    flow_keys = [*_CELL_COLUMNS, "sector"]
    y_expr, x_expr = _offset_cell("course_deg + 90", "step")
    abeam_cells = counts.withColumn(
        "step", F.explode(F.lit(list(CELLS_ABEAM)))
    ).selectExpr(
        f"struct({', '.join(flow_keys)}) flow",
        f"{y_expr} cell_y",
        f"{_wrap_cell_x(x_expr)} cell_x",
        "sector",
    )
    mean_expr = f"sum(n_vessels) / {len(CELLS_ABEAM)} AS abeam"
    abeam_stats = aggregate(
        abeam_cells.join(counts, flow_keys), ["flow"], mean_expr
    ).select("flow.*", "abeam")
    joined = with_area.join(area_stats, list(area_cols)).join(
        abeam_stats, flow_keys, "left"
    )
    return joined.selectExpr("*", "greatest(usual / n_sailed, abeam) AS background")


def _detect_flows(passages: DataFrame, min_vessels: int) -> DataFrame:
    exploded = passages.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS turned"
    ).selectExpr(
        *_CELL_COLUMNS,
        f"pmod(sector + turned, {N_SECTORS}) AS sector",
        "turned",
        "mmsi",
        "cog",
    )
    counts = aggregate(
        exploded,
        [*_CELL_COLUMNS, "sector"],
        "count(DISTINCT mmsi) AS n_vessels",
        "count_if(turned = 0) AS n_central",
        f"{_mean_course('cog')} AS course_deg",
    )
    exceeds_background = (
        f"n_vessels >= {min_vessels} + floor(2 * background + 4 * sqrt(background))"
    )
    rank_key = "struct(n_vessels, n_central, sector)"
    has_stronger_neighbour = f"exists(rivals, r -> r > {rank_key} AND pmod(r.sector - sector + 2, {N_SECTORS}) <= 4)"
    y_expr = f"(cell_y + {90 * CELLS_PER_DEGREE}L)"
    x_expr = f"(cell_x + {180 * CELLS_PER_DEGREE})"
    flow_id_expr = (
        f"({y_expr} * {360 * CELLS_PER_DEGREE} + {x_expr}) * {N_SECTORS} + sector"
    )
    candidates_expr = (
        f"collect_list({rank_key}) OVER (PARTITION BY cell_y, cell_x) AS rivals"
    )
    return (
        _with_background_traffic(materialize(counts))
        .filter(exceeds_background)
        .selectExpr("*", candidates_expr)
        .filter(f"NOT {has_stronger_neighbour}")
        .selectExpr(f"{flow_id_expr} AS node", *_CELL_COLUMNS, "course_deg")
    )


def _find_lane_cells(flows: DataFrame, min_cells: int) -> DataFrame:
    y_expr, x_expr = _offset_cell("course_deg", "step")
    neighbour_cells = (
        flows.selectExpr("*", f"explode(array(0, {CELLS_AHEAD - 1})) AS step")
        .selectExpr("*", f"explode(sequence({y_expr} - 1, {y_expr} + 1)) AS y")
        .selectExpr("*", f"explode(sequence({x_expr} - 1, {x_expr} + 1)) AS x")
        .selectExpr(
            "node origin",
            "course_deg origin_deg",
            "y cell_y",
            f"{_wrap_cell_x('x')} cell_x",
        )
    )
    edges = neighbour_cells.join(flows, _CELL_COLUMNS).filter(
        motion.course_difference("origin_deg", "course_deg") <= MAX_TURN_DEG
    )

    def find_components(edges: DataFrame) -> DataFrame:
        members = materialize(
            flows.join(connected_components(edges, "origin", "node"), "node")
        )
        component_stats = aggregate(
            members,
            ["component"],
            "count(DISTINCT cell_y, cell_x) AS n_cells",
            "hypot(avg(sin(radians(course_deg))), avg(cos(radians(course_deg)))) AS straightness",
        )
        return join_lookup(members, component_stats, ["component"], ["node"])

    members = find_components(edges)
    curved_nodes = members.filter(f"straightness < {_MIN_STRAIGHTNESS}").selectExpr(
        "node", "true AS bent"
    )
    if not curved_nodes.isEmpty():
        same_leg = f"floor(origin_deg / {_LEG_SECTOR_DEG}) = floor(course_deg / {_LEG_SECTOR_DEG})"
        members = find_components(
            edges.join(curved_nodes, "node", "left").filter(
                f"bent IS NULL OR {same_leg}"
            )
        )
    lanes = members.filter(f"n_cells >= {min_cells}")
    return lanes.selectExpr("component AS lane_id", *_CELL_COLUMNS, "course_deg")


def _with_lane(df: DataFrame, cells: DataFrame, how: str) -> DataFrame:
    joined = join_lookup(df, cells, _CELL_COLUMNS, ["mmsi"], how)
    on_course = motion.course_difference("cog", "course_deg") <= MAX_TURN_DEG
    return joined.withColumn("in_lane", on_course)


def _compute_centre_lines(passages: DataFrame, cells: DataFrame) -> DataFrame:
    """Bin passages by distance along the lane axis and compute each bin's centre and width."""
    cell_lat, cell_lon = (
        f"({axis} + 0.5D) / {CELLS_PER_DEGREE}" for axis in _CELL_COLUMNS
    )
    lane_axes = aggregate(
        cells,
        ["lane_id"],
        f"avg({cell_lat}) AS axis_lat",
        f"{_mean_course(cell_lon)} AS axis_lon",
        f"radians({_mean_course('course_deg')}) AS axis",
    )
    projected = (
        join_lookup(passages, lane_axes, ["lane_id"], ["mmsi"])
        .withColumns(geo.plane_offset("axis_lat", "axis_lon", "lat", "lon"))
        .selectExpr(
            "*",
            f"floor((north_m * cos(axis) + east_m * sin(axis)) / {POINT_SPACING_M}) AS station",
        )
    )
    station_stats = aggregate(
        projected,
        ["lane_id", "station"],
        "avg(lat) AS lat",
        f"{_mean_course('lon')} AS lon",
        f"{_mean_course('cog')} AS course_deg",
        "avg(sog) AS mean_sog",
        "count(DISTINCT mmsi) AS n_vessels",
        "count(*) AS n",
        "var_pop(north_m) AS nn",
        "var_pop(east_m) AS ee",
        "covar_pop(north_m, east_m) AS ne",
    ).withColumns({"lon": geo.wrap_degrees("lon"), "c": F.radians("course_deg")})
    cross_track_variance = "ee * pow(cos(c), 2) + nn * pow(sin(c), 2) - ne * sin(2 * c)"
    lane_window = "OVER (PARTITION BY lane_id)"
    pooled_variance = (
        f"sum(squares) {lane_window} / greatest(sum(n - 1) {lane_window}, 1)"
    )
    smoothed_variance = f"(squares + {_PRIOR_PASSAGES} * {pooled_variance}) / (n - 1 + {_PRIOR_PASSAGES})"
    lane_totals = aggregate(
        passages, ["lane_id"], "count(DISTINCT mmsi) AS lane_vessels"
    )
    with_sum_squares = station_stats.selectExpr(
        "*", f"n * greatest({cross_track_variance}, 0) AS squares"
    )
    return with_sum_squares.join(lane_totals, "lane_id").selectExpr(
        "lane_id",
        "row_number() OVER (PARTITION BY lane_id ORDER BY station) AS point_no",
        "lat",
        "lon",
        "course_deg",
        f"4 * sqrt({smoothed_variance} + {_FIX_ERROR_M**2}) AS width_m",
        "mean_sog",
        "n_vessels",
        "lane_vessels",
    )
