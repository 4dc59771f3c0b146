"""Select the archive windows that tracks are drawn from and count their contents.

A window selected *by label* covers a labelled group of files and one group on each side. A window
selected *by time* covers lines received from an hour before a batch's end to half an hour after.
All lines in a window, including rejected ones, are numbered in arrival order as ``sample_no``, and
downsampling keeps the multiples of a sampling interval. Input lines come from
:class:`~nearwake.operators.outline.LineMetadata`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nearwake.operators.archive import FILES_PER_BATCH, label_file_batches
from nearwake.operators.bounds import build_key_prefilter
from nearwake.operators.frames import aggregate
from nearwake.operators.inspection import (
    track_time_ranges,
    requested_vessels,
    range_join_periods,
)
from nearwake.operators.joins import join_lookup
from nearwake.operators.ordered import window_over_blocks, running_sum
from nearwake.operators.outline import LineMetadata, estimate_sort_partitions
from nearwake.operators.sentences import BLOCK_KEYS
from nearwake.schemas import ARRIVAL_ORDER
from nearwake.workspace import ScratchSpace, materialize

_COUNT_INPUT_COLUMNS = [*BLOCK_KEYS, "line_no", "decoded", "mmsi"]


def number_in_windows(
    window_lines: DataFrame,
    lines: DataFrame | None = None,
    range_column: str | None = None,
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Add ``sample_no``, the row number of each line within its ``window_id``.

    For overlapping windows, also pass the source ``lines``. The copies in ``window_lines`` are then
    only counted: each block of ``lines`` is shuffled and sorted once, then exploded for each of its
    windows. Each window must contain whole blocks, or all lines in a range of ``range_column``.
    """
    window_block_keys = ["window_id", *BLOCK_KEYS]
    lines, partition_keys = (
        (window_lines, window_block_keys) if lines is None else (lines, BLOCK_KEYS)
    )
    agg_exprs = ["count(*) AS n_lines"]
    lines_expr = "_lines"
    if range_column:
        agg_exprs += [
            f"min({range_column}) AS _least",
            f"max({range_column}) AS _greatest",
        ]
        lines_expr = (
            f"filter(_lines, line -> line.{range_column} BETWEEN _least AND _greatest)"
        )

    block_stats = (scratch or ScratchSpace()).keep(
        aggregate(window_lines, window_block_keys, *agg_exprs)
    )
    end_offsets = window_over_blocks(
        block_stats, ["window_id"], "file", ["line_block"], _end=running_sum("n_lines")
    )
    # A range may cover only a few lines of a block, so its count can understate the block's size.
    n_partitions = estimate_sort_partitions(
        lines.selectExpr("1 AS n_lines")
        if range_column
        else block_stats.dropDuplicates(partition_keys)
    )

    def repartition_by_block(df: DataFrame) -> DataFrame:
        keyed = df.selectExpr("*", f"struct({', '.join(partition_keys)}) AS _block")
        return keyed.repartition(n_partitions, "_block")

    value_columns = [
        name for name in lines.columns if name not in (*window_block_keys, "line_no")
    ]
    sorted_lines_expr = f"sort_array(collect_list(struct({', '.join(['line_no', *value_columns])}))) AS _lines"
    return (
        aggregate(repartition_by_block(lines), ["_block"], sorted_lines_expr)
        .join(repartition_by_block(end_offsets).hint("shuffle_hash"), "_block")
        .selectExpr("*", f"posexplode({lines_expr}) AS (_place, _line)")
        .selectExpr(
            "window_id",
            *BLOCK_KEYS,
            "_line.*",
            "_end - n_lines + _place + 1 AS sample_no",
        )
        .select(*dict.fromkeys([*lines.columns, "window_id", "sample_no"]))
    )


def aggregate_window_counts(
    windows: DataFrame, numbered_lines: DataFrame, intervals: Sequence[int]
) -> DataFrame:
    """Count files, lines, decoded lines and points per ``window_id`` and interval ``every_n``.

    Decoded lines and points are counted after sampling; a point is a line with an ``mmsi``. An
    empty window has a null ``decode_rate``.
    """
    if min(intervals) < 1:
        raise ValueError(
            f"the sampling interval must be at least 1, not {min(intervals)}"
        )
    interval_expr = f"explode(array({', '.join(map(str, set(intervals)))})) AS every_n"
    group_keys = ["window_id", "every_n"]
    file_counts = aggregate(
        numbered_lines.selectExpr("*", interval_expr),
        [*group_keys, "file"],
        "count(*) AS n_lines",
        "count_if(sample_no % every_n = 0 AND decoded) AS n_decoded",
        "count_if(sample_no % every_n = 0 AND mmsi IS NOT NULL) AS n_points",
    )
    return aggregate(
        file_counts.unionByName(
            windows.selectExpr("window_id", interval_expr), allowMissingColumns=True
        ),
        group_keys,
        "count(file) AS n_files",
        "coalesce(sum(n_lines), 0) AS n_lines",
        "coalesce(sum(n_decoded), 0) AS n_decoded",
        "sum(n_decoded) / sum(n_lines) AS decode_rate",
        "coalesce(sum(n_points), 0) AS n_points",
    )


def track_window_counts(
    lines: DataFrame,
    requests: DataFrame,
    intervals: Sequence[int] = (1, 10),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run :func:`aggregate_window_counts` for every label and requested batch.

    ``chosen_by`` gives the window type. Label windows count points for all requested vessels, while
    time windows count only those for the vessels requested for that batch.
    """
    vessel_requests = requested_vessels(requests)
    with ScratchSpace() as scratch:
        metadata = LineMetadata(
            lines, build_key_prefilter(vessel_requests, "mmsi"), scratch
        )

        labels = scratch.keep(label_file_batches(metadata.lines, files_per_batch))
        label_windows = labels.selectExpr("batch_label AS window_id").distinct()
        step = files_per_batch
        adjacent_windows_expr = f"explode(sequence(batch_label - {step}, batch_label + {step}, {step})) window_id"
        file_windows = labels.selectExpr("file", adjacent_windows_expr).join(
            label_windows, "window_id"
        )
        label_window_lines = join_lookup(
            metadata.lines, file_windows, ["file"], ["line_no"], scratch=scratch
        )
        masked_lines = _mask_unmatched_mmsi(
            metadata.lines.select(_COUNT_INPUT_COLUMNS),
            vessel_requests.select("mmsi"),
            scratch,
        )
        by_label = label_windows, number_in_windows(
            label_window_lines, masked_lines, scratch=scratch
        )

        batch_ends = vessel_requests.select("batch_end_s").dropna().distinct()
        timestamped_lines = metadata.timed(track_time_ranges(batch_ends, "batch_end_s"))
        timestamped_lines = scratch.keep(
            timestamped_lines.select(*_COUNT_INPUT_COLUMNS, "rx_s")
        )
        time_window_lines = range_join_periods(
            timestamped_lines, batch_ends, [], ARRIVAL_ORDER
        )
        time_window_lines = time_window_lines.withColumnRenamed(
            "batch_end_s", "window_id"
        )
        numbered_lines = number_in_windows(
            time_window_lines, timestamped_lines, "rx_s", scratch
        )
        window_requests = vessel_requests.selectExpr("batch_end_s AS window_id", "mmsi")
        by_time = batch_ends.toDF("window_id"), _mask_unmatched_mmsi(
            numbered_lines, window_requests, scratch
        )

        def compute_counts(
            chosen_by: str, windows: DataFrame, numbered_lines: DataFrame
        ) -> DataFrame:
            counts = aggregate_window_counts(windows, numbered_lines, intervals)
            return counts.selectExpr(f"'{chosen_by}' AS chosen_by", "*")

        return materialize(
            compute_counts("label", *by_label).union(compute_counts("time", *by_time))
        )


def _mask_unmatched_mmsi(
    lines: DataFrame, requested_keys: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return all ``lines``, setting ``mmsi`` to null where no row of ``requested_keys`` matches."""
    lookup = requested_keys.distinct().selectExpr("*", "mmsi AS named")
    joined = join_lookup(
        lines, lookup, requested_keys.columns, ARRIVAL_ORDER, "left", scratch
    )
    return joined.drop("mmsi").withColumnRenamed("named", "mmsi")
