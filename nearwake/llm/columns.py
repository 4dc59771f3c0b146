"""Column expressions shared by the corpus operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return the key that identifies and sorts documents: the ID (nulls last), then a text hash.

    Rows with the same ID and text count as one document; rows that share only an ID do not.
    """
    return F.expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )


def word_count(text: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def to_hex(col_name: str) -> Column:
    """Format a bigint's 64 bits as 16 lowercase hex digits."""
    return F.lpad(F.lower(F.hex(col_name)), 16, "0")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine`` in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_level = F.length(F.bin(F.greatest(F.size(array) - 1, F.lit(0)))) - 1
        return F.aggregate(F.sequence(F.lit(0), max_level), array, scan_step)

    return let(values, scan)
