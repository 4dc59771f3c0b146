"""Geospatial expressions for distances, grid indexing and map projection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Earth radius used for distance calculations.
EARTH_RADIUS_M = 6_373_000
METRES_PER_DEGREE = EARTH_RADIUS_M * math.pi / 180
NAUTICAL_MILE_M = 1852

# Mercator projection parameters: sphere radius, latitude of true scale, and bounds in degrees.
MAP_RADIUS_M = 6_370_997
MAP_TRUE_SCALE_LAT = 20
MAP_LAT_LIMIT = 80
WORLD_LON_LIMIT = 180
TRACK_LON_LIMIT = 160

CELLS_PER_DEGREE = 100


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle (haversine) distance in metres; null if any coordinate is null."""
    haversine = (
        f"pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) "
        f"* cos(radians({lat2})) * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2)"
    )
    # Rounding error can push the haversine of antipodal points above 1, where asin returns NaN.
    return F.expr(f"{2 * EARTH_RADIUS_M} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def is_valid_position(lat: str = "lat", lon: str = "lon") -> Column:
    """Check that both coordinates are strictly within range. Zero is treated as missing."""
    return F.expr(
        f"{lat} > -90 AND {lat} < 90 AND {lat} != 0 AND {lon} > -180 AND {lon} < 180 AND {lon} != 0"
    )


def region(lat: str = "lat", lon: str = "lon") -> Column:
    """Return the 10-degree region code, 100 * row + column, ranging from 101 to 1836.

    A position on a boundary is assigned to the region farther from zero.
    """
    row = f"IF({lat} >= 0, 10 + floor({lat} / 10), 9 - floor(-{lat} / 10))"
    column = f"IF({lon} >= 0, 19 + floor({lon} / 10), 18 - floor(-{lon} / 10))"
    return F.expr(f"CAST(100 * {row} + {column} AS INT)")


def grid_cell(
    lat: str = "lat", lon: str = "lon", per_degree: int = CELLS_PER_DEGREE
) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices in a grid of ``per_degree`` cells per degree."""
    return {
        "cell_y": F.expr(f"CAST(floor({lat} * {per_degree}) AS INT)"),
        "cell_x": F.expr(f"CAST(floor({lon} * {per_degree}) AS INT)"),
    }


def unit_vector(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Return unit-sphere ``x``, ``y`` and ``z``, which avoid pole and antimeridian edge cases."""
    return {
        "x": F.expr(f"cos(radians({lat})) * cos(radians({lon}))"),
        "y": F.expr(f"cos(radians({lat})) * sin(radians({lon}))"),
        "z": F.expr(f"sin(radians({lat}))"),
    }


def wrap_degrees(angle: str) -> Column:
    """Wrap an angle or longitude into [-180, 180). In-range values lose no precision."""
    return F.expr(f"({angle}) - 360 * floor((({angle}) + 180) / 360)")


def plane_offset(lat1: str, lon1: str, lat2: str, lon2: str) -> dict[str, Column]:
    """Return the ``north_m`` and ``east_m`` offsets from the first position to a nearby one."""
    metres_per_lon_degree = F.expr(
        f"{METRES_PER_DEGREE}D * cos(radians(({lat1} + {lat2}) / 2))"
    )
    return {
        "north_m": F.expr(f"{METRES_PER_DEGREE}D * ({lat2} - {lat1})"),
        "east_m": metres_per_lon_degree * wrap_degrees(f"{lon2} - {lon1}"),
    }


def is_on_map(
    lon_limit: float = WORLD_LON_LIMIT, lat_limit: float = MAP_LAT_LIMIT
) -> Column:
    """Check that ``lat`` and ``lon`` are non-zero and within the map bounds (inclusive)."""
    return F.expr(
        f"lat != 0 AND lat BETWEEN -{lat_limit} AND {lat_limit} "
        f"AND lon != 0 AND lon BETWEEN -{lon_limit} AND {lon_limit}"
    )


def mercator(
    lon_limit: float = WORLD_LON_LIMIT,
    lat_limit: float = MAP_LAT_LIMIT,
    lat_ts: float = MAP_TRUE_SCALE_LAT,
) -> dict[str, Column]:
    """Project to Mercator ``map_x`` and ``map_y``, in metres from the map's lower-left corner.

    ``lat_ts`` is the latitude of true scale.
    """
    scale = f"{MAP_RADIUS_M} * cos(radians({lat_ts}))"

    def northing(lat: str) -> str:
        return f"ln(tan(pi() / 4 + radians({lat}) / 2))"

    return {
        "map_x": F.expr(f"{scale} * radians(lon + {lon_limit})"),
        "map_y": F.expr(f"{scale} * ({northing('lat')} - {northing(f'-{lat_limit}')})"),
    }
