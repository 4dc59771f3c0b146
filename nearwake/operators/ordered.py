"""Window functions for partitions that are too large for a single task.

A regular window sends all rows for a key to one task, and a backlog file or a placeholder MMSI can
account for a third of an archive. To handle this skew, each key's rows are split into *blocks*.
One window runs within each block, a second runs over one summary row per block, and the two
results are combined.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.operators.frames import aggregate
from nearwake.workspace import materialize

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class WindowFunction:
    """A block-wise window function defined by four SQL templates."""

    inside: str
    """Within-block expression, evaluated over ``{window}``."""
    summary: str
    """Aggregate that reduces a block, ordered by ``{order}``, to its summary value."""
    outside: str
    """Cross-block expression on the per-block ``{summary}``, evaluated over ``{window}``."""
    combined: str = "coalesce({inside}, {outside})"


def lag_value(value: str) -> WindowFunction:
    """Return the previous row's ``value``. It must be non-null, so wrap it in a struct if needed."""
    return WindowFunction(
        f"lag({value}) OVER ({{window}})",
        f"max_by({value}, {{order}})",
        "lag({summary}) OVER ({window})",
    )


def lead_value(value: str) -> WindowFunction:
    """Return the next row's ``value``, which must be non-null."""
    return WindowFunction(
        f"lead({value}) OVER ({{window}})",
        f"min_by({value}, {{order}})",
        "lead({summary}) OVER ({window})",
    )


def last_non_null(value: str) -> WindowFunction:
    """Forward-fill ``value`` with the last non-null value at or before the current row."""
    return WindowFunction(
        f"last({value}, true) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"max_by({value}, IF({value} IS NULL, NULL, {{order}}))",
        f"last({{summary}}, true) OVER ({{window}} {_PRECEDING_FRAME})",
    )


def running_sum(value: str) -> WindowFunction:
    """Return the cumulative sum of ``value``, including the current row."""
    return WindowFunction(
        f"sum({value}) OVER ({{window}} {_CUMULATIVE_FRAME})",
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "coalesce({inside}, 0) + coalesce({outside}, 0)",
    )


def total(value: str) -> WindowFunction:
    """Return the sum of ``value`` over the entire window partition."""
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return WindowFunction(
        "NULL",
        f"sum({value})",
        f"sum({{summary}}) OVER ({{window}} {unbounded_frame})",
        "{outside}",
    )


def preceding_max(value: str) -> WindowFunction:
    """Return the maximum ``value`` over all preceding rows."""
    return WindowFunction(
        f"max({value}) OVER ({{window}} {_PRECEDING_FRAME})",
        f"max({value})",
        f"max({{summary}}) OVER ({{window}} {_PRECEDING_FRAME})",
        "greatest({inside}, {outside})",
    )


def window_over_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order: Sequence[str],
    /,
    **columns: WindowFunction,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys`` and sorted by ``order``, block by block.

    ``block_col`` must be non-decreasing in ``order``, ``order`` must be unique within a block, and
    the key and block columns must be non-null.
    """
    block_keys = [*keys, block_col]
    within_block = _window_spec(block_keys, order)
    across_blocks = _window_spec(keys, [block_col])
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"

    local_exprs = []
    summary_exprs = []
    carry_exprs = []
    result_exprs = []
    for name, window_fn in columns.items():
        local_col = f"_inside_{name}"
        summary_col = f"_summary_{name}"
        carry_col = f"_outside_{name}"
        local_exprs.append(
            f"{window_fn.inside.format(window=within_block)} AS {local_col}"
        )
        summary_exprs.append(
            f"{window_fn.summary.format(order=sort_key)} AS {summary_col}"
        )
        carry_expr = window_fn.outside.format(summary=summary_col, window=across_blocks)
        carry_exprs.append(f"{carry_expr} AS {carry_col}")
        result_exprs.append(
            f"{window_fn.combined.format(inside=local_col, outside=carry_col)} AS {name}"
        )

    carry_values = aggregate(rows, block_keys, *summary_exprs).selectExpr(
        *block_keys, *carry_exprs
    )
    passthrough_cols = [name for name in rows.columns if name not in columns]
    joined = rows.selectExpr("*", *local_exprs).join(carry_values, block_keys, "left")
    return joined.selectExpr(*passthrough_cols, *result_exprs)


def window_over_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **columns: WindowFunction,
) -> DataFrame:
    """Apply :func:`window_over_blocks` to data with no natural block column.

    Range partitions serve as the blocks. They are materialized first, because their boundaries
    are sampled and would change on recomputation. ``keys`` may be empty.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    return window_over_blocks(
        materialize(partitioned), keys, "_range", order, **columns
    ).drop("_range")


def _window_spec(partition_cols: Sequence[str], order: Sequence[str]) -> str:
    partition_by = (
        f"PARTITION BY {', '.join(partition_cols)} " if partition_cols else ""
    )
    return f"{partition_by}ORDER BY {', '.join(order)}"
