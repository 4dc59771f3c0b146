"""Mixing sources to target weights by hash thresholds, in built-in functions.

Every document has a fixed pseudo-random *draw*. A source is taken whole as often as its target
allows, and once more for the documents whose draw lies under the source's threshold. Thresholds
come from histograms: sizes are summed by source and the leading bits of the draw, and only the
bucket in which the budget runs out is split by further bits. Documents are never sorted, and the
mix for a larger budget contains the mix for a smaller one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.llm.columns import unique_column_name
from nearwake.operators.frames import aggregate
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import window_over_ranges, running_sum, total
from nearwake.workspace import ScratchSpace

DRAW_BITS = 60
BITS_PER_HISTOGRAM = 10


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` per ``source``: those of ``cycle`` in turn, by code point with null last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    ranked = window_over_ranges(
        sources, [], ["unnamed", "source"], rank=running_sum("1")
    )
    weights = F.lit([float(weight) for weight in cycle])
    return ranked.select(
        "source", weights[(F.col("rank") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: int = 3,
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target``, and the ``copies`` of the row in the mix.

    ``docs`` has a ``source`` and a whole-number ``size``, such as words or tokens, and ``weights``
    has a ``source`` and its ``weight``. The sources divide ``share`` times the size of all
    documents by weight. No target exceeds ``max_repeats`` times its source's size; the excess goes
    to the others. Each source's mix misses its target by at most half a document and a rounding.

    The draw depends on the ``identity`` columns and the ``seed`` only, so reruns agree. Rows with
    equal identities are taken or left together, like one document. A null source is a source, and
    a null or negative size is 0. A source without a positive weight or size has no copies, and
    one that is listed twice has its greater weight. An empty table stays empty.
    """
    if share < 0 or max_repeats < 1:
        raise ValueError(
            "the share must not be negative, and max_repeats must be at least 1"
        )
    key, draw, plan = (
        unique_column_name(docs, name) for name in ("source_key", "draw", "plan")
    )
    drawn = docs.withColumns(
        {
            key: F.xxhash64("source"),
            draw: F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), *identity), 64 - DRAW_BITS
            ),
        }
    )
    with ScratchSpace() as scratch:
        sizes = scratch.keep(
            drawn.selectExpr(
                f"{key} source", f"{draw} draw", "greatest(bigint(size), 0) size"
            )
        )
        quotas = scratch.keep(
            _compute_quotas(sizes, weights, share, max_repeats, scratch)
        )
        plans = quotas.join(
            _compute_thresholds(sizes, quotas, scratch), "source", "left"
        ).selectExpr(
            f"source AS {key}",
            f"struct(source_size, target, passes, threshold) AS {plan}",
        )
        planned = join_lookup(drawn, plans, [key], [draw])
    results = {
        "source_size": F.col(plan).source_size,
        "target": F.col(plan).target,
        "copies": F.expr(f"int({plan}.passes) + IF({draw} < {plan}.threshold, 1, 0)"),
    }
    return planned.withColumns(results).drop(key, draw, plan)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix_sources` ``copies`` times, numbered by ``copy_no``."""
    return mixed.filter("copies > 0").withColumn(
        "copy_no", F.expr("explode(sequence(1, copies))")
    )


def _compute_quotas(
    sizes: DataFrame,
    weights: DataFrame,
    share: float,
    max_repeats: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Per source: its ``target``, as whole ``passes`` and a ``budget`` for one pass more."""
    named = weights.filter("weight > 0").selectExpr(
        "xxhash64(source) AS source", "weight"
    )
    sources = scratch.keep(
        aggregate(sizes, ["source"], "sum(size) AS source_size").join(
            aggregate(named, ["source"], "double(max(weight)) AS weight"),
            "source",
            "left",
        )
    )
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Supposing that just the n roomiest sources stay under their limits gives a size per unit of
    # weight. Every wrong n gives too little, so the greatest is the one that resharing ends at.
    by_room = window_over_ranges(
        sources.dropna().selectExpr("*", "-source_size / weight AS tightness"),
        [],
        ["tightness", "source"],
        free_weight=running_sum("weight"),
        free_size=running_sum("source_size"),
        all_size=total("source_size"),
    )
    level = f"max(({float(wanted)}D - {max_repeats} * (all_size - free_size)) / free_weight)"
    per_weight = by_room.selectExpr(level).first()[0] or 0.0
    target = f"least(double({max_repeats} * source_size), {per_weight}D * coalesce(weight, 0))"
    return sources.selectExpr(
        "source", "source_size", f"{target} AS target"
    ).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS budget",
    )


def _compute_thresholds(
    sizes: DataFrame, quotas: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Per source with a budget, the ``threshold`` under which the sizes come nearest to it."""
    unsettled = quotas.filter("budget > 0").select("source", "budget")
    spent = "sum(size) OVER (PARTITION BY source ORDER BY bucket) - size"
    settled = []
    for shift in range(DRAW_BITS - BITS_PER_HISTOGRAM, -1, -BITS_PER_HISTOGRAM):
        histogram = aggregate(
            sizes.withColumn("bucket", F.shiftright("draw", shift)),
            ["source", "bucket"],
            "sum(size) AS size",
            "min(draw) AS low",
            "max(draw) AS high",
        )
        boundary = scratch.keep(
            histogram.join(unsettled.select("source", "budget"), "source")
            .withColumn("budget", F.expr(f"budget - ({spent})"))
            .filter("budget >= 0 AND budget < size")
        )
        settled.append(boundary.filter("low = high"))
        unsettled = boundary.filter("low < high").drop("size", "bucket")
        if unsettled.isEmpty():
            break
        inside = join_lookup(sizes, unsettled, ["source"], ["draw"], scratch=scratch)
        sizes = scratch.keep(
            inside.filter("draw BETWEEN low AND high").select(sizes.columns)
        )
    threshold = "IF(2 * budget >= size, low + 1, low) AS threshold"
    return reduce(DataFrame.union, settled).selectExpr("source", threshold)
