"""Read text files into rows with line numbers.

Small files are read whole. Larger files are read in parallel splits, so no file has to fit in a
single task. In both cases, lines are numbered in the task that reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.functions.kernels import scan_split_ends, scan_splits
from nearwake.operators.frames import aggregate, empty_frame, evaluate_once
from nearwake.operators.joins import join_lookup

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Spark reports paths as URIs, in which a plus sign is not an escaped space.
FILE_PATH = "url_decode(replace(_metadata.file_path, '+', '%2B'))"
_BYTE_ORDER_MARK = "\ufeff"
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


class TextFiles:
    """Reader for the text files under ``paths`` whose names match ``glob``.

    The ``file`` column holds the file name, or the full path if ``full_paths`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: str | Sequence[str],
        glob: str,
        recursive: bool = False,
        full_paths: bool = False,
    ):
        self._spark = spark
        self._paths = [paths] if isinstance(paths, str) else list(paths)
        self._options = {"pathGlobFilter": glob, "recursiveFileLookup": recursive}
        self._file = (
            FILE_PATH if full_paths else f"substring_index({FILE_PATH}, '/', -1)"
        )

    def lines(self) -> DataFrame:
        """Read all files as rows of ``file``, ``line_no`` (1-based) and ``line``."""
        small_file_lines = self.small_files().selectExpr(
            "file", "posexplode(lines) AS (place, line)"
        )
        numbered_lines = small_file_lines.selectExpr(
            "file", "place + 1L AS line_no", "line"
        )
        return numbered_lines.unionByName(self.lines_of_large_files().drop("mark"))

    def small_files(self) -> DataFrame:
        """Return one row per small ``file`` with its ``lines`` array, split on CRLF, CR or LF."""
        without_bom = (
            f"IF(startswith(value, '{_BYTE_ORDER_MARK}'), substr(value, 2), value)"
        )
        normalized_text = f"replace(replace({without_bom}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"
        n_lines = "size(pieces) - IF(element_at(pieces, -1) = '', 1, 0)"
        return (
            self._spark.read.text(self._paths, wholetext=True, **self._options)
            .filter(f"_metadata.file_size <= {MAX_WHOLE_FILE_BYTES}")
            .selectExpr(
                f"{self._file} AS file", f"split({normalized_text}, chr(10)) AS pieces"
            )
            .transform(evaluate_once, "pieces")
            .selectExpr("file", f"slice(pieces, 1, {n_lines}) AS lines")
        )

    def lines_of_large_files(self, mark: Column | None = None) -> DataFrame:
        """Read the large files as rows of ``file``, ``line_no``, ``line`` and ``mark``.

        ``mark`` is a short, sparse value that is forward-filled within each file. A first pass
        computes each split's line count and last non-null mark. Only these summaries are
        propagated to later splits.
        """
        self._pin_splits()
        split_id = (
            "xxhash64(_metadata.file_path, start, _metadata.file_block_length) AS split"
        )
        rows = (
            self._spark.read.text(self._paths, **self._options)
            .filter(f"_metadata.file_size > {MAX_WHOLE_FILE_BYTES}")
            .withColumn("start", F.col("_metadata.file_block_start"))
            .selectExpr(
                f"{self._file} AS file",
                "start",
                split_id,
                "make_valid_utf8(value) AS line",
            )
            .withColumn("mark", F.expr("string(NULL)") if mark is None else mark)
        )
        if rows.isEmpty():
            return empty_frame(
                self._spark, f"{schemas.LINE_SCHEMA}, mark {dict(rows.dtypes)['mark']}"
            )

        def apply_kernel(kernel: Callable, unused_column: str) -> DataFrame:
            pruned_df = rows.drop(unused_column)
            return pruned_df.mapInArrow(
                kernel, pruned_df.schema.toNullable().add("place", "long")
            )

        summary_aggs = "max(place) AS n_lines", "max_by(mark, place) AS mark"
        split_summaries = aggregate(
            apply_kernel(scan_split_ends, "line"),
            ["split", "file", "start"],
            *summary_aggs,
        )
        window_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        window_spec = f"PARTITION BY file ORDER BY start {window_frame}"
        split_offsets = split_summaries.selectExpr(
            "split",
            f"coalesce(sum(n_lines) OVER ({window_spec}), 0) AS lines_before",
            f"last(mark, true) OVER ({window_spec}) AS inherited",
        )
        lines = join_lookup(
            apply_kernel(scan_splits, "start"),
            split_offsets,
            ["split"],
            ["place"],
            "left",
        )
        split_mismatch_error = (
            "raise_error('a file or the size of splits changed while it was read')"
        )
        line_no = f"coalesce(lines_before, {split_mismatch_error}) + place AS line_no"
        return lines.selectExpr(
            "file", line_no, "line", "coalesce(mark, inherited) AS mark"
        )

    def _pin_splits(self) -> None:
        """Pin the input split size, which by default varies with the number of executors."""
        if self._spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
            self._spark.conf.set(
                _MIN_PARTITIONS_SETTING, self._spark.sparkContext.defaultParallelism
            )
