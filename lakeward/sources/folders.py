"""Small-file I/O and renames within a directory, on any Hadoop-compatible file system."""

from __future__ import annotations

import time

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from lakeward.session import get_file_system


class Folder:
    """File system operations on a directory. All names are relative to ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._system = get_file_system(spark, path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def age(self, name: str) -> float | None:
        """Return the seconds since an entry was last modified, or None if it doesn't exist."""
        try:
            status = (
                self._system.getFileStatus(self._at(name))
                if self.exists(name)
                else None
            )
        except Py4JJavaError:
            if self.exists(name):
                raise
            return None
        return status and time.time() - status.getModificationTime() / 1000

    def entries(self, name: str = ".") -> list[str]:
        """List a directory, excluding names that start with ``_`` or ``.``, which Parquet readers ignore."""
        statuses = self._system.listStatus(self._at(name)) if self.exists(name) else []
        return [
            entry
            for status in statuses
            if not (entry := status.getPath().getName()).startswith(("_", "."))
        ]

    def files(self) -> list[str]:
        """List the :meth:`entries` that aren't directories."""
        return [
            name
            for name in self.entries()
            if not self._system.isDirectory(self._at(name))
        ]

    def read(self, name: str) -> str | None:
        """Return a file's contents as text, or None if it doesn't exist."""
        if not self.exists(name):
            return None
        stream = self._system.open(self._at(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        stream = self._system.create(self._at(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Never overwrites an existing target."""
        target_path = self._at(target)
        if not self._system.exists(parent := target_path.getParent()):
            self._system.mkdirs(parent)
        if self._system.exists(target_path) or not self._system.rename(
            self._at(source), target_path
        ):
            raise OSError(f"can't move {source} to {target} in {self._path}")

    def merge(self, source_dir: str, target_dir: str) -> None:
        """Move the entries of ``source_dir`` into ``target_dir``, recursively merging common subdirectories."""
        for entry in self.entries(source_dir):
            source = f"{source_dir}/{entry}"
            target = f"{target_dir}/{entry}"
            (self.merge if self._system.isDirectory(self._at(target)) else self.move)(
                source, target
            )

    def _at(self, name: str):
        return self._hadoop_path(self._path if name == "." else f"{self._path}/{name}")
