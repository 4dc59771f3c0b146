"""Per-line archive metadata for the track jobs, extracted in a single scan of the raw text."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.functions import geo
from nearwake.operators import sentences
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.decoding import POSITION_FIELDS, decode_fields
from nearwake.operators.frames import evaluate_once
from nearwake.operators.joins import join_lookup
from nearwake.operators.quality import metrics_from_counts
from nearwake.workspace import ScratchSpace

LINES_PER_TASK = 1_000_000


def estimate_sort_partitions(blocks: DataFrame) -> int:
    """Estimate the number of partitions needed to sort ``blocks`` from their ``n_lines``.

    Without their text, lines take only a few bytes in a shuffle. Spark sizes partitions by bytes,
    so it would otherwise assign millions of lines to each task.
    """
    n_lines = blocks.agg(F.sum("n_lines")).first()[0] or 0
    return max(
        n_lines // LINES_PER_TASK + 1,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )


class LineMetadata:
    """Each line's file position, own time and ``decoded`` flag, materialized without the raw text.

    Lines that match ``vessel_filter`` and have a position on the track map also keep ``mmsi``,
    ``lat`` and ``lon``. ``vessel_filter`` is a SQL predicate on ``mmsi``; None matches no vessels.
    """

    def __init__(
        self, lines: DataFrame, vessel_filter: str | None, scratch: ScratchSpace
    ):
        with_time = sentences.with_own_time(lines)
        decoded = decode_fields(sentences.parse_sentences(with_time), POSITION_FIELDS)
        is_selected = F.expr(f"status = 'ok' AND {vessel_filter or 'false'}")
        flagged = decoded.withColumn(
            "drawn", is_selected & geo.is_on_map(geo.TRACK_LON_LIMIT)
        )
        self._scratch = scratch
        self.lines = scratch.keep(
            evaluate_once(flagged, "drawn").selectExpr(
                *sentences.BLOCK_KEYS,
                "line_no",
                "rx_s" if sentences.has_receive_times(lines) else "own_s",
                "status = 'ok' AS decoded",
                *(
                    f"IF(drawn, {name}, NULL) AS {name}"
                    for name in ("mmsi", *POSITION_FIELDS)
                ),
            )
        )

    def figures(self) -> dict[str, Any]:
        """Return the total line count, decoded line count and decode rate."""
        return metrics_from_counts(
            *self.lines.selectExpr("count(*)", "count_if(decoded)").first()
        )

    def timed(
        self,
        time_ranges: CoveringRanges | None = None,
        rows: str = "true",
        always_include: str | None = None,
    ) -> DataFrame:
        """Return the lines matching the SQL predicate ``rows``, with their ``rx_s``.

        Lines outside ``time_ranges`` may be pruned unless they match ``always_include``. The stamp
        index identifies the blocks that can overlap those ranges; pruned blocks are not shuffled.
        """
        always_include = "true" if time_ranges is None else always_include or "false"
        time_ranges = time_ranges or CoveringRanges([])
        if sentences.has_receive_times(self.lines):
            return self.lines.filter(rows).filter(
                f"{always_include} OR {time_ranges.hold('rx_s')}"
            )
        is_required = f"own_s IS NOT NULL OR {rows}"
        flag_aggs = (
            f"bool_or({rows}) AS has_rows",
            f"bool_or({always_include}) AS needed",
        )
        index = sentences.build_stamp_index(
            self.lines, *flag_aggs, f"count_if({is_required}) AS n_lines"
        )
        overlaps_ranges = time_ranges.meet("first_s", "last_s")
        blocks = self._scratch.keep(
            index.filter(f"has_rows AND (needed OR {overlaps_ranges})")
        )
        required_lines = self.lines.filter(is_required)
        pruned = join_lookup(
            required_lines,
            blocks,
            sentences.BLOCK_KEYS,
            ["line_no"],
            "semi",
            self._scratch,
        )
        repartitioned = pruned.repartition(
            estimate_sort_partitions(blocks), *sentences.BLOCK_KEYS
        )
        return sentences.stamp_as_of(repartitioned, blocks).filter(rows).drop("own_s")
