"""Number, batch, split and sample the files and lines of an archive in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearwake.operators.frames import aggregate, first_per_key
from nearwake.operators.ordered import window_over_ranges, running_sum
from nearwake.operators.reports import bucket_minute
from nearwake.operators.sentences import with_line_block
from nearwake.schemas import ARRIVAL_ORDER

FILES_PER_BATCH = 30
_FILE_NAME_SAMPLE_SIZE = 1000


def number_files(lines: DataFrame) -> DataFrame:
    """Return one row per ``file`` with a 1-based ``file_no`` assigned in file name order."""
    return window_over_ranges(
        lines.select("file").distinct(), [], ["file"], file_no=running_sum("1")
    )


def label_file_batches(
    lines: DataFrame, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Return one row per ``file`` with its ``batch_label``.

    The label is the file number rounded up to a multiple of ``files_per_batch``.
    """
    if files_per_batch < 1:
        raise ValueError(f"a batch needs at least one file, not {files_per_batch}")
    label_expr = f"file_no + pmod(-file_no, {files_per_batch}) AS batch_label"
    return number_files(lines).selectExpr("file", label_expr)


def split_into_deliveries(df: DataFrame, n_deliveries: int = 2) -> list[DataFrame]:
    """Split ``df`` into consecutive deliveries of whole files, with roughly equal file counts."""
    sample = (
        df.select("file")
        .distinct()
        .orderBy(F.xxhash64("file"))
        .take(_FILE_NAME_SAMPLE_SIZE)
    )
    file_names = sorted(row.file for row in sample) or [""]
    boundaries = sorted(
        {
            file_names[len(file_names) * i // n_deliveries]
            for i in range(1, n_deliveries)
        }
    )
    boundary_conditions = [
        F.lit(True),
        *(F.col("file") >= boundary for boundary in boundaries),
        F.lit(False),
    ]
    return [df.filter(start & ~end) for start, end in pairwise(boundary_conditions)]


def sample_every_nth(
    lines: DataFrame,
    n: int = 1,
    order_by: Sequence[str] = (),
    index: DataFrame | None = None,
) -> DataFrame:
    """Keep every ``n``-th line and add ``sample_no``, its 1-based row number across all files.

    Unparseable lines are counted too. Forward-fill timestamps before sampling so that those on
    skipped lines still propagate. Files are sorted by the ``order_by`` columns, then by name. Pass
    an ``index`` with ``n_lines`` for exactly these lines' blocks to skip the counting pass.
    """
    if n < 1:
        raise ValueError(f"the sampling interval must be at least 1, not {n}")
    lines = with_line_block(lines)
    block_keys = [*order_by, "file", "line_block"]
    line_counts = (
        aggregate(lines, block_keys, "count(*) AS n_lines") if index is None else index
    )
    block_sizes = line_counts.selectExpr(*block_keys, "n_lines AS _size")
    offsets = window_over_ranges(block_sizes, [], block_keys, _end=running_sum("_size"))
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(block_keys)} ORDER BY line_no) AS _place"
    return (
        lines.selectExpr("*", row_number_expr)
        .join(offsets, block_keys)
        .selectExpr(*lines.columns, "_end - _size + _place AS sample_no")
        .filter(f"sample_no % {n} = 0")
    )


def refile_by_minute(sentences: DataFrame) -> DataFrame:
    """Prefix each timestamped sentence with its receive time and assign a per-minute ``new_file``.

    Decodable sentences are deduplicated within each minute, keeping the first to arrive. Fragments
    and other rejected sentences are all kept, since identical ones may belong to different messages.
    """
    keyed = bucket_minute(sentences).selectExpr(
        "*",
        "regexp_replace(line, '^[^!,]+', '') AS sentence",
        "IF(status = 'ok', NULL, struct(file, line_no)) AS own_place",
    )
    dedup_keys = ["minute_s", "sentence", "own_place"]
    return first_per_key(
        keyed, dedup_keys, ARRIVAL_ORDER, [*ARRIVAL_ORDER, "rx_s"]
    ).selectExpr(
        "format_string('%010d.txt', minute_s) AS new_file",
        *ARRIVAL_ORDER,
        "concat(rx_s, ' ', sentence) AS line",
    )
