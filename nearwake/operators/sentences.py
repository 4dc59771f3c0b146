"""Parse raw log lines into sentences with a receive time and status.

A line is ``[stamp]!AIVDM,fragments,fragment no,sequence id,channel,payload,fill*checksum``. Most
lines have no timestamp (*stamp*), so it is forward-filled from the previous one in the same file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearwake.functions import clock, payload
from nearwake.functions.clock import TIMESTAMP_WIDTH
from nearwake.operators.frames import evaluate_once

LINES_PER_BLOCK = 50_000
BLOCK_KEYS = ["file", "line_block"]
_INVALID_TIME = -1

# Each rule is (status, reason, SQL predicate). A line is rejected by the first rule it matches.
_REJECTION_RULES = [
    ("malformed", "empty_line", "line = ''"),
    ("malformed", "few_fields", "fill IS NULL AND regexp_count(line, ',') < 6"),
    ("malformed", "empty_field", "fill IS NULL OR startswith(line, ',')"),
    ("nonzero_fill", "nonzero_fill", "fill != '0'"),
    ("bad_payload", "bad_character", f"NOT {payload.HAS_VALID_CHARACTERS}"),
    ("bad_payload", "short_header", f"{payload.N_BITS} < {payload.HEADER_BITS}"),
    (
        "bad_payload",
        "unknown_type",
        f"msg_type < 1 OR msg_type > {payload.MESSAGE_TYPES[-1]}",
    ),
    ("bad_payload", "wrong_length", f"NOT {payload.has_valid_length()}"),
]


def with_line_block(lines: DataFrame) -> DataFrame:
    """Add ``line_block``, which splits a file of any length into task-sized blocks."""
    if "line_block" in lines.columns:
        return lines
    return lines.selectExpr("*", f"line_no DIV {LINES_PER_BLOCK} AS line_block")


def with_own_stamp(lines: DataFrame, stamp_width: int = TIMESTAMP_WIDTH) -> DataFrame:
    """Add ``own_stamp``, the first field's prefix, unless that field is empty or starts with ``!``."""
    if "own_stamp" in lines.columns:
        return lines
    return lines.withColumn("own_stamp", clock.own_stamp("line", stamp_width))


def split_sentences(lines: DataFrame, stamp_width: int = TIMESTAMP_WIDTH) -> DataFrame:
    """Add each line's ``own_stamp`` and sentence fields. Missing fields are null."""
    lines = with_own_stamp(lines, stamp_width)
    with_fields = lines.selectExpr("*", "split(line, ',', 8) AS _fields").selectExpr(
        "*",
        "get(_fields, 1) AS fragments",
        "get(_fields, 2) AS fragment_no",
        "get(_fields, 3) AS sequence_id",
        "get(_fields, 4) AS channel",
        "get(_fields, 5) AS payload",
        "IF(get(_fields, 6) != '', left(get(_fields, 6), 1), NULL) AS fill",
    )
    return with_fields.drop("_fields")


def classify_sentences(sentences: DataFrame) -> DataFrame:
    """Add each line's ``status``, rejection ``reason`` and declared ``msg_type``.

    The status is the first match among ``malformed``, ``nonzero_fill``, ``bad_payload`` and
    ``ok``. Checksums are not verified and fragments are not reassembled.
    """
    when_clauses = " ".join(
        f"WHEN {predicate} THEN '{reason}'" for _, reason, predicate in _REJECTION_RULES
    )
    reason_to_status = ", ".join(
        f"'{reason}', '{status}'" for status, reason, _ in _REJECTION_RULES
    )
    return (
        sentences.withColumn("msg_type", F.expr(payload.sextet(0)))
        .selectExpr("*", f"CASE {when_clauses} END AS reason")
        .selectExpr("*", f"coalesce(map({reason_to_status})[reason], 'ok') AS status")
    )


def normalize_receive_time(rows: DataFrame, stamp: str = "stamp") -> DataFrame:
    """Add ``rx_s``, the ``stamp`` column parsed to Unix seconds, or null if it is invalid."""
    return rows.withColumn("rx_s", clock.parse_receive_time(stamp))


def has_receive_times(lines: DataFrame) -> bool:
    """Return whether the reader has already forward-filled the stamps, as the text log reader does."""
    return "rx_s" in lines.columns


def with_own_time(lines: DataFrame, stamp_width: int = TIMESTAMP_WIDTH) -> DataFrame:
    """Add ``line_block``, ``own_stamp`` and its parsed time ``own_s``, which is negative if invalid."""
    with_stamp = with_own_stamp(with_line_block(lines), stamp_width)
    parsed_time = F.coalesce(
        clock.parse_receive_time("own_stamp"), F.lit(_INVALID_TIME)
    )
    return with_stamp.withColumn("own_s", F.when(F.isnotnull("own_stamp"), parsed_time))


def build_stamp_index(lines: DataFrame, *aggs: str | Column) -> DataFrame:
    """Build an index with one row per block, including any extra ``aggs``. Requires ``own_s``.

    Each row has the stamp inherited from earlier blocks, and the bounds ``first_s`` and ``last_s``
    on the receive times in the block.
    """
    fill_cols = _forward_fill_columns(lines)
    aggs = (
        *(
            f"max_by({name}, IF({name} IS NULL, NULL, line_no)) AS last_{name}"
            for name in fill_cols
        ),
        f"min(nullif(own_s, {_INVALID_TIME})) AS first_s",
        "max(own_s) AS last_s",
        *aggs,
    )
    blocks = lines.groupBy(*BLOCK_KEYS).agg(
        *(F.expr(agg) if isinstance(agg, str) else agg for agg in aggs)
    )
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_spec = f"PARTITION BY file ORDER BY line_block {frame}"
    inherited_exprs = (
        f"last(last_{name}, true) OVER ({window_spec}) AS inherited_{name}"
        for name in fill_cols
    )
    inherited_time = F.expr(f"nullif(inherited_own_s, {_INVALID_TIME})")
    time_bounds = {
        "first_s": F.least("first_s", inherited_time),
        "last_s": F.greatest("last_s", inherited_time),
    }
    return blocks.selectExpr("*", *inherited_exprs).withColumns(time_bounds)


def stamp_as_of(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Forward-fill ``rx_s`` and ``stamp`` from the last stamp at or before each row in its file.

    Looks within the row's block first, so ``rows`` must include all of that block's stamped lines,
    then falls back to the ``index`` from :func:`build_stamp_index`. Only columns used downstream
    are shuffled. ``stamp`` is omitted unless both ``rows`` and ``index`` contain raw stamps.
    """
    fill_cols = {
        name: alias
        for name, alias in _forward_fill_columns(rows).items()
        if f"inherited_{name}" in index.columns
    }
    window_spec = (
        "PARTITION BY file, line_block ORDER BY line_no ROWS UNBOUNDED PRECEDING"
    )
    in_block_exprs = (
        f"last({name}, true) OVER ({window_spec}) AS inside_{name}"
        for name in fill_cols
    )
    fill_exprs = (
        f"coalesce(inside_{name}, inherited_{name}) AS {fill_cols[name]}"
        for name in fill_cols
    )
    joined = rows.selectExpr("*", *in_block_exprs).join(index, BLOCK_KEYS, "left")
    filled = joined.selectExpr(*rows.columns, *fill_exprs)
    return filled.withColumn("rx_s", F.expr(f"nullif(rx_s, {_INVALID_TIME})"))


def carry_forward_stamp(
    lines: DataFrame, stamp_width: int = TIMESTAMP_WIDTH, index: DataFrame | None = None
) -> DataFrame:
    """Add ``stamp`` and its ``rx_s`` by forward-filling ``own_stamp`` within each file.

    Invalid stamps and stamps on rejected lines also propagate, so this must run before any filter.
    Times are parsed before the fill, once per stamp rather than once per line. Receive times
    already set by the reader are left unchanged. To save a scan, pass a materialized ``index`` of
    the same files from :func:`build_stamp_index`.
    """
    with_time = with_own_time(lines, stamp_width)
    if has_receive_times(lines):
        return with_time.drop("own_s")
    return stamp_as_of(
        with_time, build_stamp_index(with_time) if index is None else index
    ).drop("own_s")


def parse_sentences(lines: DataFrame, stamp_width: int = TIMESTAMP_WIDTH) -> DataFrame:
    """Split and classify lines without a shuffle. Use this when receive times are not needed."""
    return classify_sentences(split_sentences(lines, stamp_width))


def stamp_sentences(
    lines: DataFrame,
    stamp_width: int = TIMESTAMP_WIDTH,
    only: str | None = None,
    index: DataFrame | None = None,
) -> DataFrame:
    """Split, classify and timestamp lines, so that downstream steps do not depend on line order.

    ``only`` is a SQL predicate on ``line`` that selects the lines to return. Other lines still
    contribute their stamps, but their text is dropped before the shuffle. For ``index``, see
    :func:`carry_forward_stamp`.
    """
    if only is None or has_receive_times(lines):
        return parse_sentences(
            carry_forward_stamp(lines, stamp_width, index).filter(only or "true")
        )
    with_time = with_own_time(lines, stamp_width)
    index = build_stamp_index(with_time) if index is None else index
    masked = with_time.withColumn("line", F.expr(f"IF({only}, line, NULL)"))
    required_lines = evaluate_once(masked, "line", "own_s").dropna(
        "all", subset=["line", "own_s"]
    )
    return parse_sentences(
        stamp_as_of(required_lines, index).filter("line IS NOT NULL")
    )


def extract_timed_payloads(
    lines: DataFrame,
    msg_types: Sequence[int] = payload.MESSAGE_TYPES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return file position, ``stamp``, ``rx_s`` and ``payload`` for table lines decoding as ``msg_types``.

    Lines are parsed map-side, so only stamps and matching payloads are shuffled.
    For ``index``, see :func:`carry_forward_stamp`.
    """
    with_time = with_own_time(lines)
    index = build_stamp_index(with_time) if index is None else index
    matching_payload = F.expr(
        f"IF(reason IS NULL AND {payload.is_type(msg_types)}, payload, NULL)"
    )
    filled = stamp_as_of(
        parse_sentences(with_time).withColumn("payload", matching_payload), index
    )
    time_cols = [name for name in ("stamp", "rx_s") if name in filled.columns]
    return filled.filter("payload IS NOT NULL").selectExpr(
        "file", "line_no", *time_cols, "payload", f"{payload.sextet(0)} AS msg_type"
    )


def _forward_fill_columns(rows: DataFrame) -> dict[str, str]:
    """Map each column of ``rows`` that needs forward-filling to its output name."""
    aliases = {"own_stamp": "stamp", "own_s": "rx_s"}
    return {name: alias for name, alias in aliases.items() if name in rows.columns}
