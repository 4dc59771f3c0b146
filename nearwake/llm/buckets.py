"""Joins on hashed keys, of which one may hold a large share of all rows.

Figures per key are aggregated and written out before they are joined back. They include the key's
size, so hot keys are cut into slices without another pass over their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nearwake.operators.frames import aggregate
from nearwake.operators.joins import SaltedTable
from nearwake.workspace import ScratchSpace

TILE_SIDE = 512
_TILE_KEYS = ["bucket", "left_tile", "right_tile"]


def prevent_broadcast(table: DataFrame) -> DataFrame:
    """Keep a join side that grows with the corpus from being broadcast for its compressed size."""
    return table.hint("merge")


def drop_singleton_buckets(members: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """The rows that are not alone in their ``bucket``, with its size ``n_members``."""
    sizes = aggregate(members, ["bucket"], "count(*) AS n_members").filter(
        "n_members > 1"
    )
    return join_buckets(members, scratch.keep(sizes))


def join_buckets(
    members: DataFrame, buckets: DataFrame, size: str = "n_members"
) -> DataFrame:
    """Join ``members`` with a stored row per ``bucket``, whose column ``size`` counts them."""
    counts = buckets.selectExpr("bucket", f"{size} AS count")
    return SaltedTable(members, ["bucket"], members.columns, counts=counts).join(
        prevent_broadcast(buckets)
    )


def join_in_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables of ``bucket, n_left, n_right, item`` into ``bucket, left, right``.

    ``n_left`` and ``n_right`` are the bucket's sizes on either side. A large bucket is cut into
    tiles of about ``TILE_SIDE`` rows a side, which are dealt to different tasks. A filter on the
    result becomes part of the join condition, so the pairs that it rejects are never emitted.
    """
    joined = _replicate_to_tiles(left, "left", "right").join(
        _replicate_to_tiles(right, "right", "left"), _TILE_KEYS
    )
    return joined.select("bucket", "left", "right")


def _replicate_to_tiles(rows: DataFrame, own: str, other: str) -> DataFrame:
    return rows.selectExpr(
        "bucket",
        f"item AS {own}",
        f"pmod(xxhash64(item), n_{own} DIV {TILE_SIDE} + 1) AS {own}_tile",
        f"explode(sequence(0L, n_{other} DIV {TILE_SIDE})) AS {other}_tile",
    )
