"""Store snapshots bucketed by minute so downstream joins and windows avoid a shuffle.

Spark only reads bucketing metadata from a catalog, so the table is registered temporarily while it
is written or opened. A sidecar file stores the bucket count, so any later session can read it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from nearwake import schemas
from nearwake.filesystem import FileSystem
from nearwake.workspace import setting


def write_bucketed(snapshots: DataFrame, path: str, n_buckets: int) -> None:
    """Write snapshots to a new directory, one file per bucket, sorted by minute and region."""
    spark = snapshots.sparkSession
    fs = FileSystem(spark, path)
    if fs.exists(path):
        raise FileExistsError(f"{path} already exists")
    columns = schemas.column_names(schemas.SNAPSHOT_SCHEMA)
    repartitioned_df = snapshots.select(columns).repartition(n_buckets, "minute_s")
    writer = repartitioned_df.write.bucketBy(n_buckets, "minute_s").sortBy(
        "minute_s", "region"
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=fs.qualified(path))
    fs.write_text(f"{path}/_buckets", str(n_buckets))


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read snapshots written by :func:`write_bucketed`, with one partition per bucket."""
    fs = FileSystem(spark, path)
    n_buckets = int(fs.read_text(f"{path}/_buckets"))
    location = fs.qualified(path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schemas.SNAPSHOT_SCHEMA}) USING parquet CLUSTERED BY (minute_s) "
            f"SORTED BY (minute_s, region) INTO {n_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def bucketed_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily allow bucketed joins on the minute plus other keys, given equal bucket counts."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, keeping its files."""
    table_name = f"nearwake_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
