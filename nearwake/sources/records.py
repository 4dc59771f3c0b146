"""Read and write encounters in the text format used by legacy detectors and their consumers.

Each batch is one file, ``<prefix><label>/part-00000``, where the label is the batch's end time in
minutes. Each line is one record in ``RECORD_FORMAT``; ``y`` is latitude and ``x`` is longitude.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake import schemas
from nearwake.filesystem import FileSystem, escape_glob
from nearwake.operators.frames import empty_frame, evaluate_once
from nearwake.sources.store import repartition_by_value
from nearwake.sources.tables import Source, is_table, read_table
from nearwake.sources.text import FILE_PATH, TextFiles

# The record template, and its field names and types in order.
RECORD_FORMAT = "Row(time=%s, y=%s, x=%s, mmsi1=%s, mmsi2=%s, distance=%s)"
RECORD_FIELD_TYPES = {
    "minute_s": "bigint",
    "lat": "double",
    "lon": "double",
    "mmsi1": "bigint",
    "mmsi2": "bigint",
    "distance_m": "double",
}
FOLDER_PREFIX = "flags"
BATCH_FILE = "part-00000"

# Strict patterns match legacy detector output; lenient ones match numbers from any typed table.
_STRICT_NUMBER_PATTERNS = {
    "bigint": "[0-9]{1,18}L?",
    "double": r"-?[0-9]+(\.[0-9]+)?(e[-+]?[0-9]{1,2})?",
}
_LENIENT_NUMBER_PATTERNS = {
    "bigint": "-?[0-9]{1,19}L?",
    "double": r"-?[0-9]+(\.[0-9]+)?(e[-+]?[0-9]{1,3})?",
}
# The same distinction applies to batch labels.
STRICT_LABEL_PATTERN = "[0-9]{1,9}"
LENIENT_LABEL_PATTERN = "-?[0-9]+"

_PARALLEL_MOVES = 8


def format_record() -> Column:
    """Format a row as a text record, with enough precision for every number to round-trip."""
    values = ", ".join(f"lower(CAST({name} AS STRING))" for name in RECORD_FIELD_TYPES)
    return F.expr(f"format_string('{RECORD_FORMAT}', {values})")


def is_writable() -> Column:
    """Return a predicate that is true when all record fields are non-null."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in RECORD_FIELD_TYPES))


def parse_records(lines: DataFrame, any_number: bool = False) -> DataFrame:
    """Add a ``parsed`` flag and the record fields, which are null for malformed lines.

    Leading and trailing spaces are allowed. ``any_number`` also accepts negative or 19-digit
    integers and three-digit exponents, which indicate corruption in legacy files.
    """
    number_patterns = (
        _LENIENT_NUMBER_PATTERNS if any_number else _STRICT_NUMBER_PATTERNS
    )
    record_pattern = re.escape(RECORD_FORMAT) % tuple(
        number_patterns[dtype] for dtype in RECORD_FIELD_TYPES.values()
    )
    values = F.when(
        F.col("line").rlike(rf"\A *{record_pattern} *\z"),
        F.expr("regexp_extract_all(line, '=([^,L)]+)')"),
    )
    return evaluate_once(lines.withColumn("_values", values), "_values").selectExpr(
        *lines.columns,
        "_values IS NOT NULL AS parsed",
        *(
            f"try_cast(_values[{index}] AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(RECORD_FIELD_TYPES.items())
        ),
    )


def read_record_lines(
    spark: SparkSession,
    source: Source,
    labels: Iterable[int] | None = None,
    folder_prefix: str = FOLDER_PREFIX,
    label_pattern: str = LENIENT_LABEL_PATTERN,
) -> DataFrame:
    """Read batch file lines with their ``batch_label``, optionally filtered to ``labels``.

    ``source`` is a directory to search recursively for batch directories, or a table of their
    lines. Missing batches and unrelated files are ignored.
    """
    if is_table(spark, source):
        lines = read_table(spark, source, schemas.LINE_SCHEMA)
    else:
        lines = TextFiles(
            spark, source, BATCH_FILE, recursive=True, full_paths=True
        ).lines()
    return _filter_and_label_batches(lines, labels, folder_prefix, label_pattern)


def write_records(
    encounters: DataFrame, prefix: str, labels: Iterable[int] = ()
) -> list[int]:
    """Write or overwrite one file per ``batch_label`` and return the labels written.

    Rows with null record fields are dropped, and records are sorted by vessel pair. Any of
    ``labels`` with no rows gets an empty file. Spark writes to a staging directory and the files
    are then moved into place, so readers never see a partial file.
    """
    fs = FileSystem(encounters.sparkSession, prefix)
    batches = repartition_by_value(encounters.filter(is_writable()), "batch_label")
    sorted_df = batches.sortWithinPartitions("batch_label", "mmsi1", "mmsi2")
    with fs.staging_folder(posixpath.dirname(prefix) or ".") as staging_dir:
        writer = sorted_df.select("batch_label", format_record()).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("batch_label").text(
            f"{staging_dir}/batches", compression="none"
        )
        staged_paths = {
            int(posixpath.dirname(path).rpartition("=")[2]): path
            for path in fs.glob(
                f"{escape_glob(staging_dir)}/batches/batch_label=*/part-*"
            )
        }
        for label in set(labels) - set(staged_paths):
            staged_paths[label] = f"{staging_dir}/{label}/empty"
            fs.write_text(staged_paths[label], "")

        def publish_batch(label: int, path: str) -> None:
            batch_dir = f"{prefix}{label}"
            if fs.exists(batch_dir):
                fs.replace_file(path, f"{batch_dir}/{BATCH_FILE}")
            else:
                fs.move(path, f"{posixpath.dirname(path)}/{BATCH_FILE}")
                fs.move(posixpath.dirname(path), batch_dir)

        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(publish_batch, staged_paths, staged_paths.values()))
    return sorted(staged_paths)


def scan_records(
    spark: SparkSession, prefix: str, labels: Iterable[int] | None = None
) -> DataFrame:
    """Read the records under ``prefix`` with their ``batch_label``, skipping malformed lines."""
    fs = FileSystem(spark, prefix)
    if labels is None:
        patterns = [f"{escape_glob(prefix)}[-0-9]*"]
    else:
        patterns = [f"{escape_glob(prefix)}{label}" for label in labels]
    matched_patterns = [pattern for pattern in patterns if fs.has_match(pattern)]
    if not matched_patterns:
        return empty_frame(spark, f"batch_label bigint, {schemas.PAIR_SCHEMA}")
    raw_df = spark.read.text(matched_patterns, pathGlobFilter=BATCH_FILE)
    lines = raw_df.selectExpr(f"{FILE_PATH} AS file", "value AS line")
    records = parse_records(
        _filter_and_label_batches(lines, None, posixpath.basename(prefix)),
        any_number=True,
    )
    return records.filter("parsed").selectExpr("batch_label", *RECORD_FIELD_TYPES)


def _filter_and_label_batches(
    lines: DataFrame,
    labels: Iterable[int] | None,
    folder_prefix: str,
    label_pattern: str = LENIENT_LABEL_PATTERN,
) -> DataFrame:
    path_pattern = rf"/{re.escape(folder_prefix)}({label_pattern})/{BATCH_FILE}\z"
    label = F.regexp_extract("file", path_pattern, 1)
    predicate = (
        label != "" if labels is None else label.isin([str(value) for value in labels])
    )
    return lines.filter(predicate).withColumn("batch_label", label.try_cast("bigint"))
