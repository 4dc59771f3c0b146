"""Equi-joins that handle skewed keys by salting or broadcasting."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from nearwake.workspace import ScratchSpace

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_TEXT_BYTES = 32_000_000
ROWS_PER_SLICE = 250_000
# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000


class SaltedTable:
    """A table whose hot keys are detected once and salted, for reuse across joins.

    Only lookup rows that match a hot key are replicated, once per salt value, so a table without
    skew uses a regular join. ``salt_cols`` names columns that vary within a key. Pass ``counts``
    to skip the counting pass: it holds keys with their ``count``, and may omit rare keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        rows_per_slice: int | None = None,
        counts: DataFrame | None = None,
    ):
        rows_per_slice = rows_per_slice or ROWS_PER_SLICE
        self._keys = list(keys)
        dtypes = dict(rows.dtypes)
        key_hash = (
            f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
        )
        if counts is None:
            sizes = rows.groupBy(F.expr(key_hash)).count()
        else:
            sizes = counts.selectExpr(key_hash, "count")
        hot_keys = (
            sizes.filter(f"count > {rows_per_slice}")
            .orderBy(F.desc("count"))
            .take(MAX_HOT_KEYS)
        )
        self._rows = rows
        self._slices = None
        if hot_keys:
            hashes = ", ".join(f"{key}L" for key, _ in hot_keys)
            sizes = ", ".join(
                f"{key}L, {count // rows_per_slice + 1}L" for key, count in hot_keys
            )
            self._slices = f"IF({key_hash} IN ({hashes}), map({sizes})[{key_hash}], 1L)"
            salt = f"pmod(xxhash64({', '.join(salt_cols)}), {self._slices}) AS _salt"
            self._rows = rows.selectExpr("*", salt)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join with ``lookup`` on the right; ``how`` is inner, left, left_semi or left_anti."""
        if self._slices is None:
            return self._rows.join(lookup, self._keys, how)
        salted_lookup = lookup.selectExpr(
            "*", f"explode(sequence(0L, {self._slices} - 1)) AS _salt"
        )
        return self._rows.join(salted_lookup, [*self._keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Join skewed ``rows`` with a ``lookup`` table that has few rows per key.

    The lookup is materialized once, in ``scratch`` if provided, and its size is estimated. Small
    lookups are broadcast; larger ones use a salted join.
    """
    lookup = (scratch or ScratchSpace()).keep(lookup)
    sizes = (
        size
        for field in lookup.schema
        for size in _estimate_byte_sizes(F.col(field.name), field.dataType)
    )
    n_rows, *n_bytes = lookup.agg(F.count("*"), *map(F.sum, sizes)).first()
    if (
        n_rows <= MAX_BROADCAST_ROWS
        and sum(filter(None, n_bytes)) <= MAX_BROADCAST_TEXT_BYTES
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return SaltedTable(rows, keys, salt_cols).join(lookup, how)


def _estimate_byte_sizes(column: Column, kind: DataType) -> Iterator[Column]:
    """Yield the byte size of each variable-width part of a column, estimated for collections."""
    if isinstance(kind, StringType | BinaryType):
        yield F.octet_length(column)
    elif isinstance(kind, ArrayType | MapType):
        yield F.octet_length(F.to_json(column)) + 8 * F.size(column).cast("bigint")
    elif isinstance(kind, StructType):
        for field in kind:
            yield from _estimate_byte_sizes(column[field.name], field.dataType)
