"""Declared schemas of the tables that jobs exchange.

Times ending in ``_s`` are Unix seconds and positions are degrees. ``(file, line_no)`` is the
*arrival order* of a line and of everything decoded from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ARRIVAL_ORDER = ("file", "line_no")

LINE_SCHEMA = "file string, line_no bigint, line string"
MESSAGE_SCHEMA = (
    "file string, line_no bigint, stamp string, rx_s bigint, payload string, msg_type int, "
    "mmsi bigint, lat double, lon double, sog double, cog double, utc_second int, nav_status int, "
    "rot_raw int, heading int, altitude int, aid_type int, part_no int, name string, "
    "ship_type int, callsign string, station_s bigint"
)
REPORT_SCHEMA = (
    "file string, line_no bigint, msg_type int, mmsi bigint, rx_s bigint, utc_second int, "
    "lat double, lon double, sog double"
)
FULL_REPORT_SCHEMA = f"{REPORT_SCHEMA}, cog double, nav_status int"
SNAPSHOT_SCHEMA = "minute_s bigint, mmsi bigint, lat double, lon double, region int"
PAIR_SCHEMA = "minute_s bigint, lat double, lon double, mmsi1 bigint, mmsi2 bigint, distance_m double"
ENCOUNTER_SCHEMA = f"batch_start_s bigint, {PAIR_SCHEMA}"
TRACK_REQUEST_SCHEMA = (
    "request_id bigint, mmsi1 bigint, mmsi2 bigint, batch_end_s bigint"
)


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def column_names(schema: str) -> list[str]:
    return StructType.fromDDL(schema).fieldNames()


def require_schema(df: DataFrame, schema: str) -> None:
    """Raise unless ``df`` has every declared column and type. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatches = [
        f"{name}: expected {dtype}, found {actual_types.get(name, 'no such column')}"
        for name, dtype in expected_types.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
