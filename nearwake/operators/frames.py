"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def aggregate(rows: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Group by ``keys`` and compute ``agg_exprs``, given as SQL strings as in ``selectExpr``."""
    return rows.groupBy(*keys).agg(*map(F.expr, agg_exprs))


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the first row per key according to ``order_by``.

    Partial aggregation reduces a hot key to one row per task before the shuffle. With numeric
    ``columns`` and a single numeric ``order_by`` column, Spark uses hash aggregation without a sort.
    """
    if len(order_by) == 1:
        return aggregate(
            rows,
            keys,
            *(f"min_by({name}, {order_by[0]}) AS {name}" for name in columns),
        )
    first_row_expr = (
        f"min_by(struct({', '.join(columns)}), struct({', '.join(order_by)})) AS _first"
    )
    return aggregate(rows, keys, first_row_expr).selectExpr(*keys, "_first.*")


def evaluate_once(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from being pushed below the computation of ``columns``.

    Catalyst pushes a predicate through a projection by inlining a column's expression at every
    reference, which repeats expensive parsing. A generator blocks this pushdown and also starts a
    new method in the generated code.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    generated = rows.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(columns)})))"
    )
    return generated.selectExpr(*rows.columns)


def build_in_predicate(column: str, values: Collection[int]) -> str:
    """Build an IN predicate on a bigint column that can be pushed down to skip files."""
    return (
        f"{column} IN ({', '.join(f'{value}L' for value in values)})"
        if values
        else "false"
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognises as an empty relation."""
    return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0")
