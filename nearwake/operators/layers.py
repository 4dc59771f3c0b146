"""Point and tile layers for rendering on a Mercator map."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo
from nearwake.operators.archive import sample_every_nth
from nearwake.operators.decoding import POSITION_FIELDS, POSITION_TYPES, decode_messages
from nearwake.operators.frames import aggregate
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.operators.sentences import carry_forward_stamp, parse_sentences

OBSERVATION_COLUMNS = [
    "file",
    "line_no",
    "msg_type",
    "mmsi",
    "lat",
    "lon",
    "map_x",
    "map_y",
]
SAMPLES_PER_CHUNK = 100_000


def project_mercator(
    df: DataFrame,
    lon_limit: float = geo.WORLD_LON_LIMIT,
    lat_limit: float = geo.MAP_LAT_LIMIT,
    lat_ts: float = geo.MAP_TRUE_SCALE_LAT,
) -> DataFrame:
    """Filter to positions within the map bounds and add projected ``map_x`` and ``map_y``."""
    in_bounds = df.filter(geo.is_on_map(lon_limit, lat_limit))
    return in_bounds.withColumns(geo.mercator(lon_limit, lat_limit, lat_ts))


def observation_layer(lines: DataFrame, every: int = 1) -> DataFrame:
    """Return a map point per position in the raw logs, sampling lines at an interval of ``every``.

    Stationary vessels and duplicate reports are retained. Timestamps are not needed, so the
    unsampled layer requires no shuffle.
    """
    sampled = lines if every == 1 else sample_every_nth(lines, every)
    return _project_observations(sampled).selectExpr(*OBSERVATION_COLUMNS)


def sample_observation_layer(lines: DataFrame, every: int = 10) -> DataFrame:
    """Return points from every nth line, with the archive-wide line number and receive time."""
    points = _project_observations(sample_every_nth(carry_forward_stamp(lines), every))
    return points.selectExpr(
        "sample_no", "file", "line_no", "mmsi", "rx_s", "map_x", "map_y"
    )


def encounter_layer(encounters: DataFrame, every: int = 1) -> DataFrame:
    """Return a map point per encounter row, optionally sampled with :func:`sample_encounters`."""
    return project_mercator(
        encounters if every == 1 else sample_encounters(encounters, every)
    )


def sample_encounters(encounters: DataFrame, every: int) -> DataFrame:
    """Sample every nth row, ordered by batch, pair, minute and position, and add ``sample_no``.

    Duplicate rows each get their own number, but are counted rather than sorted individually.
    """
    if every < 1:
        raise ValueError(f"the sampling interval must be at least 1, not {every}")
    keys = ["batch_start_s", "mmsi1", "mmsi2", "minute_s"]
    nulls_last = (
        f"coalesce({name}, double('inf')) AS _{name}" for name in ("lat", "lon")
    )
    deduplicated = aggregate(encounters, [*keys, "lat", "lon"], "count(*) AS copies")
    numbered = window_over_ranges(
        deduplicated.selectExpr("*", *nulls_last),
        [],
        [*keys, "_lat", "_lon"],
        last_no=running_sum("copies"),
    )
    chunk_size = every * SAMPLES_PER_CHUNK
    chunk_samples = (
        f"sequence(chunk_no, least(chunk_no + {chunk_size - 1}, last_no), {every})"
    )
    return (
        numbered.selectExpr(
            "*", f"((last_no - copies) DIV {every} + 1) * {every} AS first_no"
        )
        .filter("first_no <= last_no")
        .selectExpr(
            "*", f"explode(sequence(first_no, last_no, {chunk_size})) AS chunk_no"
        )
        .repartition("chunk_no")
        .selectExpr(f"explode({chunk_samples}) AS sample_no", *keys, "lat", "lon")
    )


def observation_tiles(
    reports: DataFrame, zooms: Sequence[int] = (0, 4, 8, 12)
) -> DataFrame:
    """Count reports and vessels per square map tile at each zoom level.

    The grid is 2 ** zoom tiles wide, with its origin at the lower left. Reports are pre-aggregated
    by vessel and tile at the highest zoom before being exploded to the other levels.
    """
    max_zoom = max(zooms)
    n = 2**max_zoom
    min_y = math.log(math.tan(math.radians(45 - geo.MAP_LAT_LIMIT / 2)))
    y_offset = f"ln(tan(pi() / 4 + radians(lat) / 2)) - {min_y}D"
    tile_coords = {
        "x": F.expr(f"CAST(least(floor({n} * (lon + 180) / 360), {n - 1}) AS INT)"),
        "y": F.expr(
            f"CAST(greatest(floor({n} * ({y_offset}) / (2 * pi())), 0) AS INT)"
        ),
    }
    vessel_tile_counts = aggregate(
        reports.filter(geo.is_on_map()).withColumns(tile_coords),
        ["x", "y", "mmsi"],
        "count(*) AS n_points",
        "count_if(sog > 0) AS n_moving",
    )
    zoom_expr = f"explode(array({', '.join(map(str, sorted(set(zooms))))})) AS zoom"
    counts_by_zoom = vessel_tile_counts.selectExpr("*", zoom_expr).selectExpr(
        "*",
        *(
            f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}"
            for axis in tile_coords
        ),
    )
    return aggregate(
        counts_by_zoom,
        ["zoom", "tile_x", "tile_y"],
        "sum(n_points) AS n_points",
        "sum(n_moving) AS n_moving",
        "count(DISTINCT mmsi) AS n_vessels",
    )


def _project_observations(lines: DataFrame) -> DataFrame:
    messages = decode_messages(parse_sentences(lines), POSITION_FIELDS, POSITION_TYPES)
    return project_mercator(messages)
