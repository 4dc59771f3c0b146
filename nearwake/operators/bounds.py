"""Summarise one table's keys as compact predicates for data skipping in another table.

Spark's dynamic pruning applies only when the other side of a join is broadcast, and only prunes
partitions. These predicates have a bounded size regardless of key count, and push down to partition
directories, row groups and Bloom filters. They allow false positives, so the exact join is still
required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.operators.frames import build_in_predicate

MAX_RANGES = 32
MAX_IN_LIST_VALUES = 2000
_HASH_BUCKETS = 2**16
_LEAST, _GREATEST = -(2**63), 2**63 - 1


class CoveringRanges:
    """At most ``MAX_RANGES`` closed ranges covering the input, merged across the smallest gaps."""

    def __init__(self, ranges: Iterable[Sequence[int]]):
        disjoint: list[list[int]] = []
        for lower, upper in sorted(map(tuple, ranges)):
            if not disjoint or lower > disjoint[-1][1] + 1:
                disjoint.append([max(lower, _LEAST), lower])
            disjoint[-1][1] = min(max(disjoint[-1][1], upper), _GREATEST)
        indices_by_gap = sorted(
            range(1, len(disjoint)), key=lambda i: disjoint[i - 1][1] - disjoint[i][0]
        )
        starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])] if disjoint else []
        ends = [*starts[1:], len(disjoint)]
        self.ranges = [
            (disjoint[start][0], disjoint[end - 1][1])
            for start, end in zip(starts, ends)
        ]

    @classmethod
    def covering(cls, df: DataFrame, lower: str, upper: str, grain: int) -> Self:
        """Build ranges covering every row's range, ignoring gaps within a ``grain``-wide bucket."""
        ranges = df.selectExpr(f"{lower} AS first", f"{upper} AS last").dropna()
        bound_aggs = F.min("first"), F.max("last")
        while True:
            buckets = ranges.groupBy(F.expr(f"first DIV {grain}")).agg(*bound_aggs)
            if (
                len(bucket_rows := buckets.take(MAX_IN_LIST_VALUES + 1))
                <= MAX_IN_LIST_VALUES
            ):
                return cls(row[1:] for row in bucket_rows)
            grain = min(grain * 1000, _GREATEST)

    @classmethod
    def since(cls, lower: int) -> Self:
        return cls([(lower, _GREATEST)])

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def whole(self, period: int) -> CoveringRanges:
        """Return these ranges expanded to ``period`` boundaries."""
        return CoveringRanges(
            (a - a % period, b - b % period + period - 1) for a, b in self.ranges
        )

    def overlaps(self, other: CoveringRanges) -> bool:
        return any(a <= d and c <= b for a, b in self.ranges for c, d in other.ranges)

    def hold(self, column: str) -> str:
        """Build a SQL predicate testing whether ``column`` falls within any range."""
        return self.meet(column, column)

    def meet(self, lower: str, upper: str) -> str:
        """Build a SQL predicate testing whether the interval between two columns overlaps a range."""
        predicates = (f"{upper} >= {a}L AND {lower} <= {b}L" for a, b in self.ranges)
        return f"({' OR '.join(predicates) or 'false'})"


def build_key_prefilter(keys: DataFrame, column: str) -> str | None:
    """Build a predicate matching all values of a bigint ``column`` in ``keys``.

    Small key sets use an IN list. Larger ones combine covering ranges with membership in a fixed
    set of hash buckets. Return None if there are no non-null values.
    """
    distinct_keys = keys.select(column).dropna().distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_IN_LIST_VALUES + 1)]
    if len(key_values) <= MAX_IN_LIST_VALUES:
        return build_in_predicate(column, key_values) if key_values else None
    bucket_expr = f"pmod(xxhash64(bigint({column})), {_HASH_BUCKETS})"
    bucket_ids = [
        value for (value,) in distinct_keys.selectExpr(bucket_expr).distinct().collect()
    ]
    ranges = CoveringRanges.covering(distinct_keys, column, column, grain=1000)
    return f"{ranges.hold(column)} AND {build_in_predicate(bucket_expr, bucket_ids)}"
