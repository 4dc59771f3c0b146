"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers match ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway = sc._gateway
        self._hadoop = sc._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = sc._jsc.hadoopConfiguration()
        self._system = self._path(path).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._matches(pattern)]

    def has_match(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = f"{path}.{uuid.uuid4().hex}.partial"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not already exist."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Overwrite ``target`` by renaming ``source``, atomically if the file system allows."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def make_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"could not make {path}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging directory in ``parent``, hidden from readers and deleted on exit."""
        staging_dir = self._make_unique_folder(parent, "_staging")
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)

    def _make_unique_folder(self, parent: str, prefix: str) -> str:
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(path)
        return path

    def _matches(self, pattern: str):
        return self._system.globStatus(self._path(pattern)) or []


class TemporaryFolder(FileSystem):
    """A temporary directory in ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = self._make_unique_folder(parent, "nearwake")
        self._made = self._path(self.path)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
