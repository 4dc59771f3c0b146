"""Extract vessel names, call signs and ship types from static messages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.functions import clock
from nearwake.operators.decoding import decode_rare_types
from nearwake.operators.frames import aggregate
from nearwake.operators.ordered import last_non_null, window_over_blocks
from nearwake.operators.reports import bucket_minute
from nearwake.workspace import materialize

STATIC_TYPES = (19, 24)
CLAIMS_SCHEMA = (
    "mmsi bigint, name string, callsign string, ship_type int, first_rx_s bigint, "
    "latest struct<rx_s: bigint, file: string, line_no: bigint>"
)
REGISTER_SCHEMA = (
    "mmsi bigint, name string, callsign string, ship_type int, n_names bigint, "
    "first_rx_s bigint, last_rx_s bigint"
)

_NULL_SENTINELS = {"name": "''", "callsign": "''", "ship_type": "0"}


def decode_static_messages(lines: DataFrame) -> DataFrame:
    """Decode timestamped static messages. Blank values become null; ``heard`` is the sort key."""
    messages = decode_rare_types(lines, list(_NULL_SENTINELS), STATIC_TYPES)
    return messages.filter("rx_s IS NOT NULL").selectExpr(
        "mmsi",
        "rx_s",
        "struct(rx_s, file, line_no) AS heard",
        *(
            f"nullif({field}, {sentinel}) AS {field}"
            for field, sentinel in _NULL_SENTINELS.items()
        ),
    )


def aggregate_identity_claims(static_messages: DataFrame) -> DataFrame:
    """Return each distinct identity a vessel reported, with when it was first and last seen."""
    return aggregate(
        static_messages,
        ["mmsi", *_NULL_SENTINELS],
        "min(rx_s) AS first_rx_s",
        "max(heard) AS latest",
    )


def build_vessel_register(claims: DataFrame) -> DataFrame:
    """Return each vessel's latest non-null fields, regardless of claim order or duplicates."""
    fields = list(_NULL_SENTINELS)
    return aggregate(
        claims,
        ["mmsi"],
        *(
            f"max_by({name}, IF({name} IS NULL, NULL, latest)) AS {name}"
            for name in fields
        ),
        "count(DISTINCT name) AS n_names",
        "min(first_rx_s) AS first_rx_s",
        "max(latest.rx_s) AS last_rx_s",
    )


def named_encounters(encounters: DataFrame, static_messages: DataFrame) -> DataFrame:
    """Add ``name1`` and ``name2``, each vessel's latest name as of the end of the minute.

    This as-of join unions names and encounters into one timeline per vessel, then forward-fills
    the names.
    """
    names = aggregate(
        bucket_minute(static_messages.filter("name IS NOT NULL")),
        ["mmsi", "minute_s"],
        "max_by(name, heard) AS name",
    ).selectExpr("*", "0 AS side")
    unpivoted = encounters.selectExpr(
        "*", "stack(2, 1, mmsi1, 2, mmsi2) AS (side, mmsi)"
    )
    timeline = unpivoted.unionByName(names, allowMissingColumns=True).withColumn(
        "day_s", clock.floor_to_period("minute_s", clock.DAY_S)
    )
    forward_filled = window_over_blocks(
        materialize(timeline),
        ["mmsi"],
        "day_s",
        ["minute_s", "side"],
        name=last_non_null("name"),
    )
    return aggregate(
        forward_filled.filter("side > 0"),
        encounters.columns,
        *(f"max(IF(side = {side}, name, NULL)) AS name{side}" for side in (1, 2)),
    )
