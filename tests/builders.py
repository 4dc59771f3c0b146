"""Test data builders. All vessels, names and positions are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import xor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas

T0 = 1_704_067_200  # 2024-01-01 00:00:00 UTC
DEGREES_PER_METRE = 180 / np.pi / 6_373_000  # in degrees of latitude

TABLE_SCHEMAS = {
    "log_lines": schemas.LINE_SCHEMA,
    "position_reports": schemas.FULL_REPORT_SCHEMA,
    "saved_encounters": schemas.ENCOUNTER_SCHEMA,
    "flag_lines": schemas.LINE_SCHEMA,
    "track_requests": schemas.TRACK_REQUEST_SCHEMA,
}

# Handwritten logs with deliberately malformed lines. Only the last line of the first log is real:
# it is a widely published sample, which checks the decoder independently of the encoder below.
KNOWN_LOGS = {
    "m0000.txt": [
        "!AIVDM,1,1,,A,13`dU0@01T0BCp0Mi1p3Q2lt0000,0*0C",
        "1704067205.000001!AIVDM,1,1,,A,13`dU0@01T0BCp0MhC03Q2lt0000,0*3F",
        "!AIVDM,1,1,,A,B3`dU0P0<P4Tv07L52hp@e?00000,0*52",
        "!AIVDM,1,1,,A,13`dU0@01T0BCp0MhbL3Q2lt0000,0*62",
        "!AIVDM,1,1,,A,13`dU0h0000BCp0MhCN3Q2lt0000,0*0C",
        "!AIVDM,1,1,,A,13`dU1001T<tSF0l4Q@3Q2lt0000,0*4D",
        "!AIVDM,1,1,,A,13`dU1@01T00000MhC03Q2lt0000,0*7F",
        "!AIVDM,2,1,1,A,53`dU0@00000000000000000000000000000000000000000000000000000,0*03",
        "!AIVDM,2,2,1,A,00000000000,2*25",
        "!AIVDM,1,1,,A,402Ds@AvP@P0N0BCp0MhC?000000,0*46",
        "",
        "1704067259.999999",
        "!AIVDM,1,1,,A,23`dU1P01@0BCp0LW323Q2lt0000,0*75",
        "!AIVDM,1,1,,A,33`dU1h01@0BCp0LW3v3Q2lt0000,0*08",
        "!AIVDM,1,1,,B,177KQJ5000G?tO`K>RA1wUbN0TKH,0*5C",
    ],
    "m0001.txt": [
        "1704067260.000000!AIVDM,1,1,,A,13`dU0@01T0BCp0MhEF3Q2lt0000,0*4F",
        "!AIVDM,1,1,,A,B3`dU0P0<P4Tv07L5Php@e?00000,0*31",
        "!AIVDM,1,1,,A,13`dU200?wNTL`1rAjP3Q2lt0000,0*49",
        "!AIVDM,1,1,,A,13`dU2@00:NTL`1rAjP3Q2lt0000,0*7B",
    ],
    "m0002.txt.tmp": [
        "1704067320.000000!AIVDM,1,1,,A,13`dU0@01T0BCp0MhEF3Q2lt0000,0*4F"
    ],
}

# The fields after the header for each message type, in order, as name:width[:scale].
_HIGH_RES_POSITION_FIELDS = "lon:28:600000 lat:27:600000"
_LOW_RES_POSITION_FIELDS = "lon:18:600 lat:17:600"
_CLASS_A_FIELDS = f"nav_status:4 rot_raw:8 sog:10:10 _:1 {_HIGH_RES_POSITION_FIELDS} cog:12:10 heading:9 utc_second:6 _:25"
_CLASS_B_FIELDS = (
    f"_:8 sog:10:10 _:1 {_HIGH_RES_POSITION_FIELDS} cog:12:10 heading:9 utc_second:6"
)
_BASE_STATION_FIELDS = f"year:14 month:4 day:5 hour:5 minute:6 second:6 _:1 {_HIGH_RES_POSITION_FIELDS} _:34"
MESSAGE_LAYOUTS = {
    1: _CLASS_A_FIELDS,
    2: _CLASS_A_FIELDS,
    3: _CLASS_A_FIELDS,
    4: _BASE_STATION_FIELDS,
    5: "_:32 callsign:42 name:120 ship_type:8 _:54 draught_m:8:10 destination:120 _:4",
    8: "_:40",
    9: f"altitude:12 sog:10:1 _:1 {_HIGH_RES_POSITION_FIELDS} cog:12:10 utc_second:6 _:34",
    11: _BASE_STATION_FIELDS,
    17: f"_:2 {_LOW_RES_POSITION_FIELDS} _:9",
    18: f"{_CLASS_B_FIELDS} _:29",
    19: f"{_CLASS_B_FIELDS} _:4 name:120 ship_type:8 _:41",
    21: f"aid_type:5 name:120 _:1 {_HIGH_RES_POSITION_FIELDS} _:34 utc_second:6 _:17",
    (24, 0): "part_no:2 name:120 _:2",
    (24, 1): "part_no:2 ship_type:8 _:42 callsign:42 _:36",
    27: f"_:2 nav_status:4 {_LOW_RES_POSITION_FIELDS} sog:6:1 cog:9:1 _:2",
}
PAYLOAD_ALPHABET = "0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVW`abcdefghijklmnopqrstuvw"


def encode(msg_type: int, mmsi: int, **field_values) -> str:
    """Encode an AIS payload. Unspecified fields are zero, and the bits between fields are ones."""
    bits = f"{msg_type:06b}11{mmsi:030b}"
    for field in MESSAGE_LAYOUTS[
        (24, field_values["part_no"]) if msg_type == 24 else msg_type
    ].split():
        name, width, scale = (*field.split(":"), 1)[:3]
        value = -1 if name == "_" else field_values.get(name) or 0
        if isinstance(value, str):
            bits += "".join(
                f"{ord(c) % 64:06b}" for c in value.ljust(int(width) // 6, "@")
            )
        else:
            bits += f"{round(value * int(scale)) % 2 ** int(width):0{width}b}"
    return "".join(
        PAYLOAD_ALPHABET[int(bits[i : i + 6], 2)] for i in range(0, len(bits), 6)
    )


def sentence(
    payload: str, stamp: object = "", framing: str = "1,1,,A", fill: int = 0
) -> str:
    body = f"AIVDM,{framing},{payload},{fill}"
    return f"{stamp}!{body}*{reduce(xor, body.encode()):02X}"


def make_moving_line(rx_s: int, mmsi: int, north_m: float = 0) -> str:
    """Build a timestamped log line for a moving vessel ``north_m`` metres north of 52 N 4 E."""
    return sentence(
        encode(1, mmsi, lat=52 + north_m * DEGREES_PER_METRE, lon=4, sog=5), rx_s
    )


def make_report(
    line_no: int, mmsi: int | None, rx_s: int | None, north_m: float = 0, **overrides
) -> dict:
    """Build a valid report ``north_m`` metres north of 52 N 4 E, then apply ``overrides``."""
    defaults = {
        "file": "a.txt",
        "msg_type": 1,
        "utc_second": 60,
        "lon": 4.0,
        "sog": 5.0,
        "cog": 0.0,
    }
    fields = {
        "line_no": line_no,
        "mmsi": mmsi,
        "rx_s": rx_s,
        "lat": 52 + north_m * DEGREES_PER_METRE,
    }
    return {**defaults, **fields, **overrides}


def make_encounter(batch_no: int, mmsi1: int, mmsi2: int, **overrides) -> dict:
    start_s = T0 + 1800 * batch_no
    defaults = {"minute_s": start_s, "lat": 52.0, "lon": 4.0, "distance_m": 50.0}
    return {
        "batch_start_s": start_s,
        "mmsi1": mmsi1,
        "mmsi2": mmsi2,
        **defaults,
        **overrides,
    }


def make_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    arrow_types = {
        "string": pa.string(),
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
    }
    arrow_types["boolean"] = pa.bool_()
    arrow_schema = pa.schema(
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_lines_df(
    spark: SparkSession, lines: Iterable[str], file: str = "a.txt"
) -> DataFrame:
    return make_df(
        spark, [(file, n, line) for n, line in enumerate(lines, 1)], schemas.LINE_SCHEMA
    )


def make_reports_df(spark: SparkSession, reports: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, reports, schemas.FULL_REPORT_SCHEMA)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    selected = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()), key=lambda r: [(v is not None, v) for v in r]
    )


def write_data_folder(folder: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_logs(folder: Path, logs: Mapping[str, Iterable[str]]) -> str:
    for name, lines in logs.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of the data files in a stored table."""
    paths = (path.relative_to(folder) for path in Path(folder).rglob("part-*"))
    return {
        str(path)
        for path in paths
        if not any(part.startswith("_") for part in path.parts)
    }


def haversine(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(np.radians, (lat1, lon1, lat2, lon2))
    sin_half_dlat = np.sin((lat2 - lat1) / 2)
    sin_half_dlon = np.sin((lon2 - lon1) / 2)
    a = sin_half_dlat**2 + np.cos(lat1) * np.cos(lat2) * sin_half_dlon**2
    return 2 * 6_373_000 * np.arctan2(np.sqrt(a), np.sqrt(np.maximum(1 - a, 0)))
