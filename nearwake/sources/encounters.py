"""Encounter storage: one folder and one file per batch, in one of three formats.

``parquet`` is for general use, and ``row_text`` is for readers of legacy detector output. Both
overwrite one batch at a time. ``versioned`` is Parquet with a manifest, which commits all batches
of a write atomically.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.functions.clock import BATCH_MINUTES, MINUTE_S
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.frames import build_in_predicate
from nearwake.sources.records import scan_records, write_records
from nearwake.sources.store import Layout, PartitionedTable
from nearwake.sources.tables import Source, read_table
from nearwake.sources.versions import VersionedTable, is_versioned

ENCOUNTER_FORMATS = ("parquet", "versioned", "row_text")


def encounter_table(
    spark: SparkSession, path: str, layout: Layout = "balanced"
) -> PartitionedTable:
    return PartitionedTable(
        spark, path, schemas.ENCOUNTER_SCHEMA, ["batch_start_s"], layout
    )


def read_encounters(spark: SparkSession, source: Source) -> DataFrame:
    """Read a typed encounter table, whether unpartitioned, partitioned or versioned."""
    if isinstance(source, str) and is_versioned(spark, source):
        return _versioned_encounter_table(spark, source).read()
    return read_table(spark, source, schemas.ENCOUNTER_SCHEMA)


def with_batch_label(
    encounters: DataFrame, origin_s: int = 0, batch_minutes: int = BATCH_MINUTES
) -> DataFrame:
    """Add ``batch_label``: the minutes from ``origin_s`` to the end of the row's batch."""
    label_expr = f"(batch_start_s - ({origin_s})) DIV {MINUTE_S} + {batch_minutes} AS batch_label"
    return encounters.selectExpr("*", label_expr)


def write_encounters(
    encounters: DataFrame,
    path: str,
    format: str = "parquet",
    origin_s: int = 0,
    batch_minutes: int = BATCH_MINUTES,
) -> None:
    """Overwrite the batch partitions present in ``encounters``, leaving all others unchanged.

    For ``row_text``, ``path`` is the folder prefix, and batch labels are relative to ``origin_s``.
    """
    if _is_text_format(format):
        write_records(with_batch_label(encounters, origin_s, batch_minutes), path)
    elif format == "versioned":
        _versioned_encounter_table(encounters.sparkSession, path).commit(encounters)
    else:
        encounter_table(encounters.sparkSession, path, "single_file").replace(
            encounters
        )


def scan_encounters(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    batches: Collection[int] | None = None,
    origin_s: int = 0,
    batch_minutes: int = BATCH_MINUTES,
) -> DataFrame:
    """Read the output of :func:`write_encounters`, optionally pruned to the given batch starts."""
    if format == "versioned":
        table = _versioned_encounter_table(spark, path)
        if batches is None:
            return table.read()
        return table.read(CoveringRanges(zip(batches, batches))).filter(
            build_in_predicate("batch_start_s", batches)
        )
    if not _is_text_format(format):
        return encounter_table(spark, path).read(batches)
    labels = None
    if batches is not None:
        labels = [
            (start_s - origin_s) // MINUTE_S + batch_minutes for start_s in batches
        ]
    batch_start_expr = (
        f"(batch_label - {batch_minutes}) * {MINUTE_S} + ({origin_s}) AS batch_start_s"
    )
    return scan_records(spark, path, labels).selectExpr(
        batch_start_expr, "* EXCEPT (batch_label)"
    )


def _versioned_encounter_table(spark: SparkSession, path: str) -> VersionedTable:
    batch_col = "batch_start_s"
    return VersionedTable(
        spark,
        path,
        schemas.ENCOUNTER_SCHEMA,
        batch_col,
        [batch_col],
        layout="single_file",
    )


def _is_text_format(format: str) -> bool:
    if format not in ENCOUNTER_FORMATS:
        raise ValueError(
            f"the format must be one of {ENCOUNTER_FORMATS}, not {format!r}"
        )
    return format == "row_text"
