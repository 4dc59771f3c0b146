"""Receive-time parsing and time bucketing. All arithmetic uses Unix seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
BATCH_MINUTES = 30
BATCH_S = BATCH_MINUTES * MINUTE_S
DAY_S = 86_400

# Width of a line's leading timestamp, and the prefixes that identify lines without one.
TIMESTAMP_WIDTH = 17
NO_TIMESTAMP_PREFIXES = "('!', ',', '')"


def floor_to_period(time: str, period_s: int, origin_s: int = 0) -> Column:
    """Round ``time`` down to the start of its period, with periods aligned to ``origin_s``."""
    if period_s <= 0:
        raise ValueError(f"a period must be positive, not {period_s} s")
    return F.expr(f"({time}) - pmod(({time}) - ({origin_s}), {period_s})")


def own_stamp(line: str, width: int = TIMESTAMP_WIDTH) -> Column:
    """Extract the raw timestamp from a line's first field, or null if it has none."""
    return F.expr(
        f"IF(left({line}, 1) IN {NO_TIMESTAMP_PREFIXES}, NULL, {_opening(line, width)})"
    )


def extract_timestamp_struct(line: str, width: int = TIMESTAMP_WIDTH) -> Column:
    """Return a struct of a line's raw ``stamp`` and parsed ``rx_s``, or null if it has none."""
    raw_ts = own_stamp(line, width)
    ts = F.struct(
        raw_ts.alias("stamp"), parse_receive_time(_opening(line, width)).alias("rx_s")
    )
    return F.when(raw_ts.isNotNull(), ts)


def parse_receive_time(raw_ts: str) -> Column:
    """Parse a timestamp's first ten significant digits as Unix seconds; null if it has fewer.

    This normalises second, millisecond and microsecond timestamps, regardless of punctuation.
    """
    digits = f"regexp_replace({raw_ts}, '[^0-9]', '')"
    return F.expr(
        f"CAST(nullif(regexp_extract({digits}, '[1-9][0-9]{{9}}', 0), '') AS BIGINT)"
    )


def _opening(line: str, width: int) -> str:
    return f"substring_index(left({line}, {width}), ',', 1)"
