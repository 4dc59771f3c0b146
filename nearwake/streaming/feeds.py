"""Read input directories as file streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from nearwake import schemas
from nearwake.filesystem import escape_glob
from nearwake.sources.logs import (
    FILES_PER_SCAN,
    LOG_GLOB,
    filter_log_lines,
    scan_stamped_logs,
)

FILES_PER_TRIGGER = 30
LOG_FORMATS = ("text", "parquet")

MicroBatchHandler = Callable[[DataFrame, int], None]

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_report_stream(
    spark: SparkSession, input_dir: str, files_per_step: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """Read a stream of decoded reports from a directory of Parquet files."""
    return _build_stream_reader(
        spark, schemas.FULL_REPORT_SCHEMA, files_per_step
    ).parquet(input_dir)


def build_stream_writer(
    stream: DataFrame, checkpoint: str, follow: bool
) -> DataStreamWriter:
    """Build a writer that stops after the available files, or keeps running with ``follow``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    return writer if follow else writer.trigger(availableNow=True)


def start_micro_batches(
    stream: DataFrame,
    handler: MicroBatchHandler,
    checkpoint: str,
    follow: bool,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its ID.

    Filter rows and prune columns beforehand: the handler's operations are not pushed down to the
    file scan.
    """
    writer = build_stream_writer(stream, checkpoint, follow).outputMode(output_mode)
    return writer.foreachBatch(handler).start()


def start_log_micro_batches(
    spark: SparkSession,
    input_dir: str,
    handler: MicroBatchHandler,
    checkpoint: str,
    files_per_step: int | None,
    format: str,
    follow: bool,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with all numbered lines of newly arrived logs.

    For ``text``, the stream only discovers new paths, and the batch reader then reads those logs
    in parallel, regardless of size. For ``parquet``, all lines of a log must arrive in the same
    micro-batch: either in one file, or simultaneously with no ``files_per_step`` limit.
    """
    if format not in LOG_FORMATS:
        raise ValueError(f"the format must be one of {LOG_FORMATS}, not {format!r}")
    if format == "parquet":
        lines = filter_log_lines(
            _build_stream_reader(spark, schemas.LINE_SCHEMA, files_per_step).parquet(
                input_dir
            )
        )
        return start_micro_batches(lines, handler, checkpoint, follow)

    def process_new_logs(paths_df: DataFrame, batch_id: int) -> None:
        # If one file name contains a glob character, Spark lists the micro-batch's other files twice.
        paths = sorted({escape_glob(row.path) for row in paths_df.collect()})
        if paths:
            handler(scan_stamped_logs(spark, paths), batch_id)

    reader = _build_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_step or FILES_PER_SCAN
    )
    path_stream = (
        reader.format("binaryFile")
        .load(input_dir, pathGlobFilter=LOG_GLOB)
        .select("path")
    )
    return start_micro_batches(path_stream, process_new_logs, checkpoint, follow)


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_step: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_step)
        if files_per_step
        else reader
    )
