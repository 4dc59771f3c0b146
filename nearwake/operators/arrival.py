"""Encode arrival order as a single bigint to select the first row per key without sorting.

Spark uses hash aggregation only if all aggregation buffer fields are fixed-width. File names are
variable-width, so selecting by name and line number sorts every row before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.operators.frames import aggregate
from nearwake.schemas import ARRIVAL_ORDER
from nearwake.workspace import materialize

MAX_FILES = 500_000
# A local relation embeds its rows in the query plan, so a large one slows every optimizer rule.
_MAX_FILES_IN_A_PLAN = 5000


def with_arrival_key(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Add ``_arrival``, a bigint that increases monotonically with ``file`` and ``line_no``.

    Each file's line number range is computed from ``source``, an optional upstream table of ``rows``
    that is cheaper to scan. The ranges are concatenated and their offsets are broadcast. If the key
    cannot be built, e.g. with more than ``MAX_FILES`` files, ``rows`` is returned unchanged.
    """
    agg_exprs = (
        "min(line_no) AS _first",
        "max(line_no) AS _last",
        "every(line_no IS NOT NULL)",
    )
    line_ranges = aggregate(rows if source is None else source, ["file"], *agg_exprs)
    file_stats = line_ranges.limit(MAX_FILES + 1).toArrow().sort_by("file")
    first_lines, last_lines, non_null_flags = (
        column.to_pylist() for column in file_stats.columns[1:]
    )
    if (
        not (0 < len(file_stats) <= MAX_FILES and all(non_null_flags))
        or file_stats["file"].null_count
    ):
        return rows
    *offsets, end_offset = accumulate(
        (last - first + 1 for first, last in zip(first_lines, last_lines)), initial=0
    )
    if end_offset >= 2**63:
        return rows
    offsets_arrow = file_stats.select(["file", "_first"]).append_column(
        "_offset", pa.array(offsets)
    )
    offsets_df = rows.sparkSession.createDataFrame(offsets_arrow)
    if len(file_stats) > _MAX_FILES_IN_A_PLAN:
        offsets_df = materialize(offsets_df)
    joined = rows.join(F.broadcast(offsets_df), "file", "left")
    return joined.selectExpr(*rows.columns, "_offset + (line_no - _first) AS _arrival")


def arrival_order_columns(rows: DataFrame) -> Sequence[str]:
    """Return the cheapest available columns for sorting ``rows`` in arrival order."""
    return ["_arrival"] if "_arrival" in rows.columns else ARRIVAL_ORDER
