"""Incrementally updated, partitioned Parquet tables that work with any Parquet reader.

A table supports one writer at a time. All writes except appends are idempotent.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from nearwake.filesystem import FileSystem, escape_glob
from nearwake.operators.frames import empty_frame
from nearwake.schemas import column_names
from nearwake.workspace import cached

Layout = Literal["balanced", "single_file", "as_is"]

MIN_BUCKETS = 8
ROWS_PER_BUCKET = 250_000


def partition_values(rows: DataFrame, column: str) -> list[int]:
    """Collect a partition column's sorted distinct values, bounded by the number of partitions."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def repartition_by_value(rows: DataFrame, column: str) -> DataFrame:
    """Repartition by ``column`` so that a partitioned write produces one file per value."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n_partitions, column)


@dataclass(frozen=True)
class PartitionedTable:
    """A table with an explicit schema. ``partitions`` are values of its first partition column.

    ``layout`` controls how rows are distributed across files: ``balanced`` rebalances them into
    reasonably sized files, ``single_file`` writes one file per partition, and ``as_is`` skips the
    shuffle.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: Sequence[str]
    layout: Layout = "balanced"

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table or the given partitions. The result is empty if nothing is written yet."""
        if partitions is None:
            existing_paths = [self.path] if self._files().exists(self.path) else []
        else:
            existing_paths = self._glob(partitions)
        escaped_paths = list(map(escape_glob, existing_paths))
        if not escaped_paths:
            return empty_frame(self.spark, self.schema)
        rows = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*escaped_paths)
        )
        return rows.selectExpr(*column_names(self.schema))

    def partitions(self) -> list[int]:
        """Return the sorted partition values that have a directory."""
        partition_dirs = self._files().glob(
            f"{escape_glob(self.path)}/{self.partition_by[0]}=*"
        )
        return sorted(
            int(partition_dir.rpartition("=")[2]) for partition_dir in partition_dirs
        )

    def add_partition(self, partition: int) -> None:
        self._files().make_folder(self._folder(partition))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows``. A retry can write them twice, so readers must tolerate duplicates."""
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame, partitions: Collection[int] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate the rest of ``partitions``."""
        old_files = set(self._glob(partitions, "/part-*"))
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        stale_files = old_files.intersection(self._glob(partitions, "/part-*"))
        for partition_dir in set(map(posixpath.dirname, stale_files)):
            empty_df = empty_frame(self.spark, self.schema).drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(partition_dir)

    def rewrite(self, rows: DataFrame, partitions: Collection[int]) -> None:
        """Run :meth:`replace` with rows derived from the table itself. Call :meth:`recover` first.

        Overwriting multiple partitions is not atomic, and a failure would lose the input needed to
        retry. The new rows are therefore fully staged first, with a marker listing the partitions.
        """
        fs = self._files()
        rows.selectExpr(*column_names(self.schema)).write.mode("overwrite").parquet(
            self._staged
        )
        fs.write_text(f"{self._staged}/_pending", " ".join(map(str, partitions)))
        self.recover()

    def update(
        self,
        rows: DataFrame,
        partitions: Collection[int],
        filter_existing: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite ``partitions`` with ``rows`` plus the rows retained by ``filter_existing``."""
        self.recover()
        if set(partitions).isdisjoint(self.partitions()):
            self.replace(rows)
        else:
            existing_df = self.read(partitions)
            self.rewrite(
                filter_existing(existing_df).unionByName(
                    rows.select(existing_df.columns)
                ),
                partitions,
            )

    def recover(self) -> None:
        """Finish a :meth:`rewrite` that was staged but not completed."""
        fs = self._files()
        marker_path = f"{self._staged}/_pending"
        if fs.exists(marker_path):
            partitions = [int(value) for value in fs.read_text(marker_path).split()]
            staged_df = self.spark.read.schema(self.schema).parquet(
                escape_glob(self._staged)
            )
            self.replace(staged_df, partitions)
            fs.move(marker_path, f"{self._staged}/_completed")

    @property
    def _staged(self) -> str:
        return f"{self.path}/_rewrite/rows"

    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def _folder(self, partition: int) -> str:
        return f"{self.path}/{self.partition_by[0]}={partition}"

    def _glob(self, partitions: Collection[int], inside: str = "") -> list[str]:
        """List partition directories, or their contents matching ``inside``, with a single glob."""
        values = ",".join(map(str, partitions))
        pattern = (
            f"{escape_glob(self.path)}/{self.partition_by[0]}={{{values}}}{inside}"
        )
        return self._files().glob(pattern) if partitions else []

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.selectExpr(*column_names(self.schema))
        if self.layout == "single_file":
            rows = repartition_by_value(rows, self.partition_by[0])
        elif self.layout == "balanced":
            rows = rows.hint("rebalance", *self.partition_by)
        return rows.write.partitionBy(*self.partition_by)


class KeyedTable:
    """A table that supports upserts by key, rewriting only the affected hash buckets.

    The bucket count is stored with the table, and a different ``buckets`` value is rejected from
    then on. If omitted, it is derived from the row count of the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        self._keys = list(keys)
        self._table = PartitionedTable(
            spark, path, f"{schema}, bucket bigint", ["bucket"]
        )
        self._files = FileSystem(spark, path)
        self._note = f"{path}/_buckets"
        self._buckets = buckets
        if buckets and (stored_buckets := self._stored_buckets()) not in (
            None,
            buckets,
        ):
            raise ValueError(f"{path} has {stored_buckets} buckets, not {buckets}")

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        return self._table.read(buckets).drop("bucket")

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """Return the buckets that the keys in ``rows`` hash to."""
        return partition_values(self._bucketed(rows), "bucket")

    def append(self, rows: DataFrame) -> list[int]:
        """Append ``rows`` without deduplicating by key, and return the affected buckets."""
        self._table.append(self._bucketed(rows))
        return self.buckets_of(rows)

    def recover(self) -> None:
        """Finish an upsert that was interrupted."""
        self._table.recover()

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing any existing rows with the same keys."""
        with cached(rows) as updates_df:
            self._table.update(
                self._bucketed(updates_df),
                self.buckets_of(updates_df),
                lambda existing_df: existing_df.join(
                    updates_df, self._keys, "left_anti"
                ),
            )

    def _stored_buckets(self) -> int | None:
        return (
            int(self._files.read_text(self._note))
            if self._files.exists(self._note)
            else None
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        n_buckets = self._stored_buckets()
        if n_buckets is None:
            n_buckets = self._buckets or max(
                MIN_BUCKETS, rows.count() // ROWS_PER_BUCKET
            )
            self._files.write_text(self._note, str(n_buckets))
        return rows.selectExpr(
            "*", f"pmod(xxhash64({', '.join(self._keys)}), {n_buckets}) AS bucket"
        )
