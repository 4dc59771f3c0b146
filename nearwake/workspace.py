"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from nearwake.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Halve Parquet's default row group size so two open files buffer as much as one normally would.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 64 * 1024 * 1024}
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="nearwake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, basename: str) -> str:
    """Return an unused path in a new shared directory that is deleted on application exit."""
    return f"{TemporaryFolder(spark, shared_folder(spark)).path}/{basename}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, into a shared Parquet table, and return a scan of that table.

    Unlike ``checkpoint()``, this also replaces the optimizer's size estimate with the actual size.
    Estimates are multiplied at every join and so grow without bound in iterative jobs.
    """
    return ScratchSpace().keep(rows)


class ScratchSpace:
    """Context manager that tracks a job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables, so it is usually passed to
    :func:`materialize`.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new table in the shared directory and return a scan of it.

        A table already materialized by this scratch space is returned unchanged.
        """
        if rows in self._folders:
            return rows
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, shared_folder(spark))
        # Shuffle files are never read after the write, but would remain until garbage collection.
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.parquet(f"{folder.path}/rows")
        table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._folders[table] = folder
        return table

    def keep_apart(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Like :meth:`keep`, but partition by ``flag_col`` so filters on it prune partitions.

        ``flag_col`` must be a boolean column without nulls.
        """
        spark = rows.sparkSession
        folder = TemporaryFolder(spark, shared_folder(spark))
        writer = rows.write.options(**_SMALL_ROW_GROUP_OPTIONS).partitionBy(flag_col)
        with (
            setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"),
            # A task would fall back to sorting by partition if it reached this many open files.
            setting(spark, _MAX_FILE_WRITERS_SETTING, "3"),
        ):
            writer.parquet(f"{folder.path}/rows")
        table = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._folders[table] = folder
        return table

    def supersede(self, previous: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as the next iteration's state and release ``previous``."""
        table = self.keep(rows.select("*"))
        self.release(previous)
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete superseded tables early, ignoring any not created by this scratch space."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for several actions. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. Other threads see it too, so it must not affect results."""
    with _settings_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
    try:
        yield
    finally:
        # When threads share a session, only the one that changed the value restores it.
        if previous_value != value:
            with _settings_lock:
                spark.conf.set(name, previous_value)
