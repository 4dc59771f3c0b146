"""Spatial self-join used by all encounter types.

Points are bucketed into the cubes of a 3D grid, so the poles and the antimeridian need no special
handling. Each point belongs to one *home* cube and is replicated to the cubes within the radius.
A chord is never longer than its arc, so two nearby points always share the home cube of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nearwake.functions import geo
from nearwake.operators.frames import aggregate, evaluate_once
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import (
    last_non_null,
    window_over_blocks,
    window_over_ranges,
    lag_value,
    running_sum,
)
from nearwake.workspace import ScratchSpace, materialize

# Wider cubes mean fewer replicated rows to shuffle but more candidate pairs to test.
CUBE_WIDTH_IN_RADII = 6
POINTS_PER_SLICE = 64
# Skew threshold: a task that ranks a cube of this size emits about two million replicated rows.
CROWDED_CUBE_SIZE = 16_000
_ROUNDING_MARGIN = 1.0001


def replicate_to_grid(
    points: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    within_s: int | None = None,
) -> DataFrame:
    """Replicate each point to every cube that may contain a neighbour at or south of its latitude.

    Adds ``_cube``, a hash of the grid indexes and ``keys``, and the ``_home`` flag. If ``within_s``
    is set, ``rx_s`` becomes a fourth grid axis.
    """
    if radius_m <= 0:
        raise ValueError(f"the radius must be positive, not {radius_m} m")
    scale = geo.EARTH_RADIUS_M / (CUBE_WIDTH_IN_RADII * radius_m)
    grid_radius = _ROUNDING_MARGIN / CUBE_WIDTH_IN_RADII
    unit_vector = {f"_{axis}": value for axis, value in geo.unit_vector().items()}
    axes = {axis: f"{axis} * {scale}D" for axis in unit_vector}
    if within_s is not None:
        axes["_t"] = f"rx_s / {CUBE_WIDTH_IN_RADII * max(within_s, 1)}"

    replicated = points.withColumns(unit_vector)
    for axis, coord in axes.items():
        upper_offset = 0 if axis == "_z" else grid_radius
        indexes = f"sequence(floor({coord} - {grid_radius}D), floor({coord} + {upper_offset}D))"
        replicated = replicated.selectExpr("*", f"explode({indexes}) AS {axis}_index")
    is_home_cube = " AND ".join(
        f"{axis}_index = floor({coord})" for axis, coord in axes.items()
    )
    return replicated.selectExpr(
        *points.columns,
        f"xxhash64({', '.join([*keys, *(f'{axis}_index' for axis in axes)])}) AS _cube",
        f"{is_home_cube} AS _home",
    )


def filter_near_anchors(
    points: DataFrame,
    anchors: DataFrame,
    radius_m: float,
    keys: Sequence[str],
    scratch: ScratchSpace,
) -> DataFrame:
    """Return distinct points sharing a cube with an anchor, a superset of those within the radius."""
    anchor_cubes = replicate_to_grid(anchors, radius_m, keys).select("_cube").distinct()
    replicated = replicate_to_grid(points, radius_m, keys)
    matched = join_lookup(
        replicated, anchor_cubes, ["_cube"], points.columns, "left_semi", scratch
    )
    return matched.select(points.columns).distinct()


def near_pairs(
    points: DataFrame,
    radius_m: float,
    keys: Sequence[str] = (),
    *,
    identity: str = "mmsi",
    same_position: bool = False,
    within_s: int | None = None,
    split_crowds: bool = False,
) -> DataFrame:
    """Return one row per pair of points with equal ``keys`` that are less than ``radius_m`` apart.

    The result contains the keys, ``distance_m``, and every other column twice, suffixed 1 and 2,
    where point 1 has the smaller ``identity``. Points with the same identity are never paired, and
    points with identical coordinates are paired only if ``same_position`` is set. ``within_s`` is
    the maximum difference in ``rx_s``.

    Each cube's points are ranked from south to north and split into fixed-size slices, and a point
    is compared only with the slices ranked before its position. This drops isolated points early,
    distributes a dense cube across many tasks, and avoids comparing co-located points with each
    other. The input is read once.

    By default, a single task ranks each cube. With ``split_crowds``, the points are materialized
    and counted first, and skewed cubes are split into strips in proportion to their size.
    """
    value_cols = [name for name in points.columns if name not in keys]
    cube_keys = ["_cube", *keys]
    partition_by = f"PARTITION BY {', '.join(cube_keys)}"
    order = ["lat", "lon", identity, *["rx_s"] * (within_s is not None)]
    position_cols = order if same_position else ["lat", "lon"]
    if split_crowds:
        replicated = replicate_to_grid(materialize(points), radius_m, keys, within_s)
        ranked = _rank_with_skew_split(replicated, cube_keys, order, position_cols)
    else:
        ranked = _rank_within_cubes(
            replicate_to_grid(points, radius_m, keys, within_s),
            cube_keys,
            order,
            position_cols,
        )

    own_slice = f"_rank DIV {POINTS_PER_SLICE}"
    earlier_slices = (
        f"sequence(0L, greatest(_ranked_before - 1, 0) DIV {POINTS_PER_SLICE})"
    )
    home_point = f"IF(_home AND _slice = {own_slice}, struct(_rank, {', '.join(value_cols)}), NULL)"
    candidates = (
        ranked.selectExpr(
            "*", f"explode(array_union({earlier_slices}, array({own_slice}))) _slice"
        )
        .repartition(*cube_keys, "_slice")
        .selectExpr(
            "*", f"collect_list({home_point}) OVER ({partition_by}, _slice) AS _hosts"
        )
        .selectExpr(*keys, *value_cols, "_ranked_before", "explode(_hosts) AS _host")
    )

    prefilters = [
        "_host._rank < _ranked_before",
        f"lat - _host.lat <= {_ROUNDING_MARGIN * radius_m / geo.METRES_PER_DEGREE}D",
        f"{identity} != _host.{identity}",
    ]
    if within_s is not None:
        prefilters.append(f"abs(rx_s - _host.rx_s) <= {within_s}")
    host_is_first = f"_host.{identity} < {identity}"
    pairs = (
        candidates.filter(" AND ".join(prefilters))
        .withColumn(
            "distance_m", geo.distance_m("_host.lat", "_host.lon", "lat", "lon")
        )
        .filter(f"distance_m < {radius_m}")
        .selectExpr(
            *keys,
            *(
                f"IF({host_is_first}, _host.{name}, {name}) AS {name}1"
                for name in value_cols
            ),
            *(
                f"IF({host_is_first}, {name}, _host.{name}) AS {name}2"
                for name in value_cols
            ),
            "distance_m",
        )
    )
    pairs = evaluate_once(pairs, *pairs.columns[len(keys) :])
    return pairs if same_position else pairs.filter("distance_m > 0")


def _rank_within_cubes(
    replicated: DataFrame,
    cube_keys: Sequence[str],
    order: Sequence[str],
    position_cols: Sequence[str],
) -> DataFrame:
    """Rank points (``_rank``) and positions (``_ranked_before``) per cube; drop single-point cubes."""
    window_prefix = f"PARTITION BY {', '.join(cube_keys)} ORDER BY"
    point_window, position_window = (
        f"{window_prefix} {', '.join(cols)}" for cols in (order, position_cols)
    )
    return (
        replicated.selectExpr(
            "*",
            f"row_number() OVER ({point_window}) - 1 AS _rank",
            f"lead(true, 1, false) OVER ({point_window}) AS _followed",
        )
        .filter("_rank > 0 OR _followed")
        .selectExpr(
            *replicated.columns,
            "_rank",
            f"rank() OVER ({position_window}) - 1 AS _ranked_before",
        )
    )


def _rank_with_skew_split(
    replicated: DataFrame,
    cube_keys: Sequence[str],
    order: Sequence[str],
    position_cols: Sequence[str],
) -> DataFrame:
    """Rank like :func:`_rank_within_cubes`, splitting skewed cubes into task-sized latitude ranges."""
    cube_sizes = aggregate(replicated, ["_cube"], "count(*) AS _size")
    with ScratchSpace() as scratch:
        skewed_cubes = scratch.keep(cube_sizes.filter(f"_size > {CROWDED_CUBE_SIZE}"))
        if skewed_cubes.isEmpty():
            return _rank_within_cubes(replicated, cube_keys, order, position_cols)
        with_size = join_lookup(replicated, skewed_cubes, ["_cube"], order, "left")
    non_skewed_ranked = _rank_within_cubes(
        with_size.filter("_size IS NULL"), cube_keys, order, position_cols
    )
    position = f"struct({', '.join(position_cols)})"
    skewed_points = with_size.filter("_size IS NOT NULL")
    numbered = window_over_ranges(
        skewed_points,
        ["_cube"],
        order,
        _place=running_sum("1"),
        _before=lag_value(position),
    )
    strips = numbered.selectExpr(
        "*",
        "_place - 1 AS _rank",
        f"_place DIV {CROWDED_CUBE_SIZE} AS _strip",
        f"IF(_before = {position}, NULL, _place - 1) AS _opening",
    )
    position_rank = last_non_null("_opening")
    skewed_ranked = window_over_blocks(
        strips, ["_cube"], "_strip", ["_rank"], _ranked_before=position_rank
    )
    return non_skewed_ranked.unionByName(
        skewed_ranked.select(non_skewed_ranked.columns)
    )
