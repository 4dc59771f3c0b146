"""Merge-on-read Parquet tables, where write cost is proportional to the size of the change.

Each commit writes a *version*, a new directory with only the changed rows, followed by a small
manifest listing the active versions. Readers load the latest manifest and merge its versions with a
join. Commits are atomic, even after a crash, and data files are never modified or deleted during a
read. A table supports one writer at a time; a commit fails if another writer has committed first.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearwake.filesystem import FileSystem, escape_glob
from nearwake.operators.bounds import CoveringRanges
from nearwake.operators.frames import aggregate, empty_frame
from nearwake.schemas import column_names
from nearwake.sources.store import Layout, PartitionedTable

# Once this many versions are active, the next commit first compacts the newer ones.
MAX_VERSIONS = 32


class Version(NamedTuple):
    """A directory of changed rows, with its size and the ranges covering its partitions."""

    folder: str
    n_bytes: int
    partitions: list[tuple[int, int]]


class Manifest(NamedTuple):
    """The table state after commit ``number``, with versions ordered oldest first."""

    number: int
    keys: list[str]
    versions: list[Version]
    load_no: int = 0


def is_versioned(spark: SparkSession, path: str) -> bool:
    return FileSystem(spark, path).exists(f"{path}/_commits")


@dataclass(frozen=True)
class VersionedTable:
    """A table where newer versions replace all older rows with the same ``keys``.

    Keys must be non-null. Without keys, versions are unioned, and ``fold`` can optionally aggregate
    rows across them. The ``partition`` column holds the start of a time period and must be
    determined by the keys.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str | None = None
    keys: Sequence[str] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None
    layout: Layout = "balanced"

    def read(self, partitions: CoveringRanges | None = None) -> DataFrame:
        """Read the table or given partitions as of the latest commit, isolated from later ones."""
        manifest = self.manifest()
        versions, predicate = manifest.versions, "true"
        if partitions is not None:
            versions = [
                version
                for version in versions
                if partitions.overlaps(CoveringRanges(version.partitions))
            ]
            predicate = partitions.hold(self.partition)
        return (
            self._merged(versions, manifest.keys, predicate)
            .filter("NOT removed")
            .drop("removed")
        )

    def newest_version(self) -> DataFrame:
        """Read the rows written by the latest commit or compaction, with their ``removed`` flag."""
        return self._merged(self.manifest().versions[-1:], self.keys)

    def commit(
        self, rows: DataFrame, emptied: DataFrame | None = None, load_no: int = 0
    ) -> DataFrame:
        """Commit ``rows`` as a new version and return a scan of it. An empty commit is a no-op.

        Keys in ``emptied`` and rows flagged as ``removed`` are tombstones that delete older rows
        with the same keys. ``load_no`` is stored in the manifest so a job can track its progress.
        """
        manifest = self.manifest()
        if manifest.keys != list(self.keys):
            raise ValueError(
                f"{self.path} has the keys {manifest.keys}, not {list(self.keys)}"
            )
        if not manifest.number:
            # Readers must not mistake this for a plain Parquet table if the first commit fails.
            self._files().make_folder(f"{self.path}/_commits")
        if len(manifest.versions) >= MAX_VERSIONS:
            manifest = self._compacted(
                manifest, _find_compaction_start(manifest.versions)
            )
        if "removed" not in rows.columns:
            rows = rows.withColumn("removed", F.lit(False))
        if emptied is not None:
            rows = rows.unionByName(emptied.withColumn("removed", F.lit(True)), True)
        new_versions = self._write(rows, manifest.number + 1)
        if new_versions:
            self._publish(
                manifest._replace(load_no=load_no), manifest.versions + new_versions
            )
        return self._merged(new_versions, self.keys)

    def compact(self) -> None:
        """Compact all versions into one, which can then be read without a join."""
        self._compacted(self.manifest(), 0)

    def superseded_folders(self) -> list[str]:
        """List the directories of compacted versions and failed commits.

        They are safe to delete once no reader is using them.
        """
        active_dirs = {version.folder for version in self.manifest().versions}
        version_dirs = self._files().glob(
            f"{escape_glob(self.path)}/version=*/attempt=*"
        )
        return [
            path
            for path in version_dirs
            if "/".join(path.split("/")[-2:]) not in active_dirs
        ]

    def manifest(self) -> Manifest:
        """Return the latest manifest.

        Commit numbers are contiguous, so an exponential search finds it without listing files.
        """
        fs, number, step = self._files(), 0, 1
        while step:
            found = fs.exists(self._manifest_path(number + step))
            number, step = (number + step, 2 * step) if found else (number, step // 2)
        if not number:
            return Manifest(0, list(self.keys), [])
        fields = json.loads(fs.read_text(self._manifest_path(number)))
        return Manifest(
            **fields | {"versions": [Version(*entry) for entry in fields["versions"]]}
        )

    def _merged(
        self, versions: Sequence[Version], keys: Sequence[str], predicate: str = "true"
    ) -> DataFrame:
        schema = f"{self.schema}, removed boolean"
        if not versions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(f"{schema}, version bigint, attempt string")
        version_dirs = (
            escape_glob(f"{self.path}/{version.folder}") for version in versions
        )
        rows = (
            reader.option("basePath", self.path)
            .parquet(*version_dirs)
            .filter(predicate)
        )
        if len(versions) > 1 and keys:
            updates_df = rows.filter(
                f"attempt != '{versions[0].folder.rpartition('=')[2]}'"
            )
            latest_version_per_key = aggregate(
                updates_df, keys, "max(version) AS newest"
            )
            rows = rows.join(latest_version_per_key, list(keys), "left").filter(
                "version = nvl(newest, version)"
            )
        elif len(versions) > 1 and self.fold:
            rows = self.fold(rows).withColumn("removed", F.lit(False))
        return rows.select(*column_names(schema))

    def _compacted(self, manifest: Manifest, start: int) -> Manifest:
        older_versions = manifest.versions[:start]
        newer_versions = manifest.versions[start:]
        if len(newer_versions) < 2:
            return manifest
        rows = self._merged(newer_versions, manifest.keys)
        compacted_versions = self._write(
            rows if older_versions else rows.filter("NOT removed"), manifest.number + 1
        )
        return self._publish(manifest, older_versions + compacted_versions)

    def _write(self, rows: DataFrame, number: int) -> list[Version]:
        """Write ``rows`` as an uncommitted version. Return it in a list, or ``[]`` if empty."""
        version_dir = f"version={number}/attempt={uuid.uuid4().hex}"
        path = f"{self.path}/{version_dir}"
        schema = f"{self.schema}, removed boolean"
        partition_by = [self.partition] if self.partition else []
        table = PartitionedTable(self.spark, path, schema, partition_by, self.layout)
        table.append(rows)
        partitions = table.partitions() if self.partition else []
        if not partitions and table.read().isEmpty():
            return []
        return [
            Version(
                version_dir,
                self._files().size(path),
                CoveringRanges(zip(partitions, partitions)).ranges,
            )
        ]

    def _publish(
        self, previous_manifest: Manifest, versions: list[Version]
    ) -> Manifest:
        manifest = previous_manifest._replace(
            number=previous_manifest.number + 1, versions=versions
        )
        fs = self._files()
        path = self._manifest_path(manifest.number)
        # Some file systems overwrite on rename, which would lose a concurrent writer's commit.
        if fs.exists(path):
            raise FileExistsError(
                f"another writer has committed to {self.path} meanwhile"
            )
        fs.write_text(path, json.dumps(manifest._asdict()))
        return manifest

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:012}.json"

    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)


def _find_compaction_start(versions: Sequence[Version]) -> int:
    """Return the index of the oldest version that grows 4x or more if merged with all newer ones.

    This limits write amplification: each row is rewritten only a few times as the table ages.
    """
    sizes = [version.n_bytes for version in versions]
    return next(
        (i for i, size in enumerate(sizes) if 4 * size <= sum(sizes[i:])), len(sizes)
    )
