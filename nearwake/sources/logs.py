"""Readers and writers for raw receiver logs and the messages decoded from them."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.filesystem import FileSystem, escape_glob
from nearwake.functions import clock
from nearwake.operators.frames import aggregate, empty_frame, evaluate_once
from nearwake.operators.sentences import (
    BLOCK_KEYS,
    normalize_receive_time,
    with_line_block,
)
from nearwake.sources.store import repartition_by_value
from nearwake.sources.tables import Source, is_table, read_table
from nearwake.sources.text import TextFiles

LOG_SUFFIX = ".txt"
LOG_GLOB = f"*{LOG_SUFFIX}"
# Maximum number of files per scan for jobs that list log paths explicitly.
FILES_PER_SCAN = 50_000
MESSAGE_FORMATS = ("parquet", "indexed", "json")
# Indexed stores use small row groups because readers can only read or skip a whole row group.
INDEXED_GROUP_BYTES = 8 * 1024 * 1024
_SENDERS_PER_ROW_GROUP = 20_000
_PARALLEL_MOVES = 16


def scan_raw_logs(
    spark: SparkSession,
    paths: str | Sequence[str],
    glob: str = LOG_GLOB,
    full_paths: bool = False,
) -> DataFrame:
    """Read numbered log lines from the given files or folders, without recursing into subfolders.

    ``file`` is the log's file name, and its sort order defines the arrival order. Set
    ``full_paths`` if names are not unique across folders.
    """
    return TextFiles(spark, paths, glob, full_paths=full_paths).lines()


def scan_stamped_logs(
    spark: SparkSession,
    paths: str | Sequence[str],
    stamp_width: int = clock.TIMESTAMP_WIDTH,
) -> DataFrame:
    """Read logs like :func:`scan_raw_logs`, adding forward-filled ``stamp`` and ``rx_s`` columns.

    Small logs are split at their timestamps in the task that reads them, so an archive of minute
    files needs one pass. Splits of a large log propagate only their last timestamp. No lines are
    shuffled.
    """
    text_files = TextFiles(spark, paths, LOG_GLOB)
    is_run_start = f"i = 0 OR left(line, 1) NOT IN {clock.NO_TIMESTAMP_PREFIXES}"
    starts_expr = (
        f"array_compact(transform(lines, (line, i) -> IF({is_run_start}, i + 1, NULL)))"
    )
    length_expr = "coalesce(get(starts, i + 1), size(lines) + 1) - start"
    runs_expr = f"transform(starts, (start, i) -> struct(start, slice(lines, start, {length_expr}) AS run))"
    small_file_lines = (
        text_files.small_files()
        .selectExpr("*", f"{starts_expr} AS starts")
        .selectExpr("file", f"inline({runs_expr}) AS (start, run)")
        .withColumn("stamp", clock.own_stamp("run[0]", stamp_width))
        .transform(normalize_receive_time)
        .transform(evaluate_once, "stamp", "rx_s")
        .selectExpr("*", "posexplode(run) AS (place, line)")
        .selectExpr(
            "file", "CAST(start + place AS BIGINT) AS line_no", "line", "stamp", "rx_s"
        )
    )
    large_file_lines = text_files.lines_of_large_files(
        clock.extract_timestamp_struct("line", stamp_width)
    )
    return small_file_lines.unionByName(
        large_file_lines.select("file", "line_no", "line", "mark.*")
    )


def filter_log_lines(lines: DataFrame) -> DataFrame:
    """Keep only the lines from files with the log suffix."""
    return lines.filter(f"endswith(file, '{LOG_SUFFIX}')")


def read_logs(spark: SparkSession, source: Source) -> DataFrame:
    """Read log lines from a folder of logs or from a table with one row per line."""
    if is_table(spark, source):
        return filter_log_lines(read_table(spark, source, schemas.LINE_SCHEMA))
    return scan_stamped_logs(spark, source)


def list_logs(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file`` name and ``path`` of each non-empty log without reading its contents."""
    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", LOG_GLOB).load(folder)
    )
    return listing.selectExpr("substring_index(path, '/', -1) AS file", "path")


def list_log_names(spark: SparkSession, source: Source) -> DataFrame:
    """List the ``file`` names in a table of lines or a folder of logs without reading any text."""
    logs = (
        read_logs(spark, source)
        if is_table(spark, source)
        else list_logs(spark, source)
    )
    return logs.select("file")


def read_logs_between(
    spark: SparkSession, source: Source, first: str, last: str
) -> DataFrame:
    """Read logs in a small, inclusive range of file names, skipping other files and row groups."""
    if is_table(spark, source):
        lines = read_logs(spark, source)
        return lines.filter(lines.file.between(first, last))
    logs = list_logs(spark, source)
    paths = [
        escape_glob(row.path)
        for row in logs.filter(logs.file.between(first, last)).collect()
    ]
    return (
        scan_stamped_logs(spark, paths)
        if paths
        else empty_frame(spark, schemas.LINE_SCHEMA)
    )


def write_logs(lines: DataFrame, folder: str, name: str = "file") -> None:
    """Write lines in arrival order to a new folder of text files named by the ``name`` column.

    Blocks of lines are sorted and concatenated in parallel, so each file's task only writes them
    out. The output is staged and moved into place once complete.
    """
    fs = FileSystem(lines.sparkSession, folder)
    if fs.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    text_expr = "array_join(sort_array(collect_list(struct(line_no, line))).line, chr(10), '') AS text"
    keyed_lines = with_line_block(lines).selectExpr("*", f"{name} AS log")
    blocks = repartition_by_value(
        aggregate(keyed_lines, ["log", *BLOCK_KEYS], text_expr), "log"
    )
    writer = blocks.sortWithinPartitions("log", *BLOCK_KEYS).select("log", "text").write
    with fs.staging_folder(posixpath.dirname(folder.rstrip("/")) or ".") as staging_dir:
        writer.option("maxRecordsPerFile", 0).partitionBy("log").text(
            f"{staging_dir}/parts", "none"
        )
        fs.make_folder(f"{staging_dir}/logs")

        def move_part_file(path: str) -> None:
            log_name = unquote(path.split("/")[-2].removeprefix("log="))
            fs.move(path, f"{staging_dir}/logs/{log_name}")

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(
                pool.map(
                    move_part_file,
                    fs.glob(f"{escape_glob(staging_dir)}/parts/log=*/part-*"),
                )
            )
        fs.move(f"{staging_dir}/logs", folder)


def write_decoded(
    messages: DataFrame, path: str, format: str = "parquet", mode: str = "append"
) -> None:
    """Write messages as Parquet or human-readable JSON Lines, appending by default.

    The ``indexed`` format is Parquet optimised for vessel lookups and requires a shuffle to write.
    It is partitioned by ``day_s`` and sorted by MMSI, with a Bloom filter on MMSI in each row
    group.
    """
    if _validate_format(format) != "indexed":
        messages.write.format(format).mode(mode).save(path)
        return
    messages_with_day = messages.withColumn(
        "day_s", clock.floor_to_period("rx_s", clock.DAY_S)
    )
    options = {
        "parquet.block.size": INDEXED_GROUP_BYTES,
        "parquet.bloom.filter.enabled#mmsi": True,
        "parquet.bloom.filter.expected.ndv#mmsi": _SENDERS_PER_ROW_GROUP,
        # Parquet does not write Bloom filters for dictionary-encoded columns.
        "parquet.enable.dictionary#mmsi": False,
    }
    sorted_messages = messages_with_day.orderBy(
        "day_s", "mmsi", "rx_s", *schemas.ARRIVAL_ORDER
    )
    sorted_messages.write.options(**options).parquet(path, mode, partitionBy="day_s")


def scan_decoded(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read messages written by :func:`write_decoded`, including ``day_s`` for indexed stores."""
    if _validate_format(format) == "indexed":
        return spark.read.schema(f"{schemas.MESSAGE_SCHEMA}, day_s bigint").parquet(
            path
        )
    return spark.read.format(format).schema(schemas.MESSAGE_SCHEMA).load(path)


def _validate_format(format: str) -> str:
    if format not in MESSAGE_FORMATS:
        raise ValueError(f"the format must be one of {MESSAGE_FORMATS}, not {format!r}")
    return format
