"""Decode AIS sentences into typed messages and position reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.functions import payload
from nearwake.operators.frames import evaluate_once
from nearwake.operators.ordered import window_over_blocks, lag_value
from nearwake.operators.sentences import (
    has_receive_times,
    parse_sentences,
    stamp_sentences,
    extract_timed_payloads,
)
from nearwake.workspace import materialize

POSITION_FIELDS = ("lat", "lon")
REPORT_FIELDS = ("utc_second", "lat", "lon", "sog")
ALL_FIELDS = tuple(
    dict.fromkeys(name for _, fields in payload.LAYOUTS for name in fields)
)

POSITION_TYPES = payload.types_with_fields(*POSITION_FIELDS)
MOBILE_TYPES = payload.types_with_fields(*REPORT_FIELDS)


def decode_messages(
    sentences: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    types: Sequence[int] = payload.MESSAGE_TYPES,
) -> DataFrame:
    """Filter to ``ok`` sentences of the given types and decode ``mmsi`` and the requested fields.

    A field is null if the row's message type lacks it, and omitted if all the types lack it.
    Sentinel values for "unknown" are preserved. Only the required part of each payload is unpacked.
    """
    valid_sentences = _evaluate_classification_once(sentences).filter(
        f"status = 'ok' AND {payload.is_type(types)}"
    )
    return _decode(valid_sentences, fields, types)


def decode_fields(sentences: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``mmsi`` and the requested fields to every sentence. Only ``ok`` rows get valid values."""
    return _decode(
        _evaluate_classification_once(sentences), fields, payload.MESSAGE_TYPES
    )


def decode_positions(
    sentences: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Decode the message types used to detect encounters: those with position, speed and UTC second."""
    return decode_messages(sentences, fields, MOBILE_TYPES)


def decode_other_messages(
    sentences: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Decode station, buoy, long-range and static reports, and headers of other non-mobile types."""
    other_types = [
        msg_type for msg_type in payload.MESSAGE_TYPES if msg_type not in MOBILE_TYPES
    ]
    return decode_messages(sentences, fields, other_types)


def decode_rare_types(
    lines: DataFrame, fields: Sequence[str], types: Sequence[int]
) -> DataFrame:
    """Decode timestamped messages of the given types from raw logs without shuffling other types."""
    type_prefilter = " OR ".join(
        f"contains(line, ',{payload.type_character(t)}')" for t in types
    )
    return decode_messages(stamp_sentences(lines, only=type_prefilter), fields, types)


def decode_timed(
    lines: DataFrame,
    fields: Sequence[str] = ALL_FIELDS,
    types: Sequence[int] = payload.MESSAGE_TYPES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Decode timestamped messages of the given types from raw logs without shuffling raw lines.

    Pass a precomputed ``index`` of the logs' timestamps to save one pass over the data.
    """
    if has_receive_times(lines):
        return decode_messages(parse_sentences(lines), fields, types)
    return _decode(extract_timed_payloads(lines, types, index), fields, types)


def decode_archive(lines: DataFrame) -> DataFrame:
    """Decode all messages in raw logs with their receive times, without filtering or deduplication."""
    return decode_timed(lines).selectExpr(*schemas.column_names(schemas.MESSAGE_SCHEMA))


def extract_reports(messages: DataFrame) -> DataFrame:
    """Filter to messages with a position and project them onto the report schema."""
    return messages.filter("lat IS NOT NULL").selectExpr(
        *schemas.column_names(schemas.REPORT_SCHEMA)
    )


def decode_reports(
    lines: DataFrame,
    types: Sequence[int] = POSITION_TYPES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Decode position reports from raw logs. See :func:`decode_timed` for ``index``."""
    return extract_reports(decode_timed(lines, REPORT_FIELDS, types, index))


def decode_voyage_messages(lines: DataFrame) -> DataFrame:
    """Reassemble two-fragment type 5 messages and decode their name, draught and destination.

    A second fragment is paired with the preceding line that has the same file, sequence ID and
    channel, if that line is a first fragment. A message takes its line number and receive time from
    its first fragment.
    """
    sequence_keys = ["file", "sequence_id", "channel"]
    parsed_cols = [
        "status",
        "fragments",
        "fragment_no",
        "sequence_id",
        "channel",
        "payload",
    ]
    fragments = materialize(
        evaluate_once(
            stamp_sentences(lines, only="contains(line, ',2,')"), *parsed_cols
        )
        .filter("status != 'malformed' AND fragments = '2'")
        .selectExpr(
            *sequence_keys, "line_block", "line_no", "rx_s", "fragment_no", "payload"
        )
    )
    prev_fragment = lag_value("struct(line_no, rx_s, fragment_no, payload)")
    reassembled = (
        window_over_blocks(
            fragments, sequence_keys, "line_block", ["line_no"], head=prev_fragment
        )
        .filter("head.fragment_no = '1' AND fragment_no = '2'")
        .selectExpr(
            "file", "head.line_no", "head.rx_s", "head.payload || payload AS payload"
        )
        .withColumn("msg_type", F.expr(payload.sextet(0)))
    )
    voyages = evaluate_once(reassembled, "payload", "msg_type").filter(
        f"msg_type = {payload.VOYAGE_TYPE} AND {payload.HAS_VALID_CHARACTERS} "
        f"AND {payload.has_valid_length()}"
    )
    layout = payload.VOYAGE_LAYOUT
    locations = [(field, [payload.VOYAGE_TYPE]) for field in layout.values()]
    return _with_payload_words(voyages, locations).selectExpr(
        "file",
        "line_no",
        "rx_s",
        f"CAST({payload.MMSI.sql()} AS BIGINT) AS mmsi",
        *(f"{field.sql()} AS {name}" for name, field in layout.items()),
    )


def _evaluate_classification_once(sentences: DataFrame) -> DataFrame:
    return evaluate_once(sentences, "status", "msg_type", "payload")


def _decode(
    sentences: DataFrame, fields: Sequence[str], types: Sequence[int]
) -> DataFrame:
    unknown_fields = set(fields) - set(ALL_FIELDS)
    if unknown_fields:
        raise ValueError(f"no message has the fields {sorted(unknown_fields)}")
    locations_by_field = {
        name: locations
        for name in fields
        if (locations := payload.field_locations(name, types))
    }
    all_locations = [
        location
        for locations in locations_by_field.values()
        for location in locations.items()
    ]
    decoded = _with_payload_words(sentences, all_locations).selectExpr(
        *sentences.columns,
        f"CAST({payload.MMSI.sql()} AS BIGINT) AS mmsi",
        *(
            f"{payload.decode_field_by_type(locations)} AS {name}"
            for name, locations in locations_by_field.items()
        ),
    )
    return evaluate_once(decoded, "mmsi", *locations_by_field)


def _with_payload_words(
    df: DataFrame, locations: Sequence[tuple[payload.Field, list[int]]]
) -> DataFrame:
    steps = payload.build_unpacking_steps(
        [(payload.MMSI, payload.MESSAGE_TYPES), *locations]
    )
    for word_exprs in steps:
        df = df.withColumns({name: F.expr(sql) for name, sql in word_exprs.items()})
    return evaluate_once(df, *steps[-1])
