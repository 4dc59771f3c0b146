"""Read and write Parquet tables. An input can be a path or an existing DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.filesystem import FileSystem, escape_glob

Source = str | DataFrame


def is_table(spark: SparkSession, source: Source) -> bool:
    """Return whether ``source`` is a DataFrame, a Parquet file or a directory of Parquet files."""
    if not isinstance(source, str) or source.rstrip("/").endswith(".parquet"):
        return True
    fs = FileSystem(spark, source)
    return fs.has_match(f"{source}/*.parquet") or fs.has_match(
        f"{source}/*=*/*.parquet"
    )


def read_table(spark: SparkSession, source: Source, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table. A DataFrame is returned unchanged."""
    if not isinstance(source, str):
        return source
    return (
        spark.read.schema(schema)
        .parquet(source)
        .selectExpr(*schemas.column_names(schema))
    )


def read_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Read decoded position reports. Missing ``cog`` and ``nav_status`` columns read as null."""
    return read_table(spark, source, schemas.FULL_REPORT_SCHEMA)


def read_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Read analyst requests for the tracks of vessel pairs."""
    return read_table(spark, source, schemas.TRACK_REQUEST_SCHEMA)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the saved table."""
    writer = df.write
    if partition_by:
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode(mode).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return saved_df.select(df.columns)
