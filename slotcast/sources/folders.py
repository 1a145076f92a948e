"""Hadoop FileSystem path wrapper for directory listings and small marker files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on HDFS, an object store or a shared mount."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    @cached_property
    def _path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.location)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write this file in place. The write is not atomic, so a crash may leave a partial file."""
        with closing(self._files.create(self._path)) as stream:
            stream.write(text.encode())

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = (
            StoragePath(self.spark, self.location.rpartition("/")[0])
            / f".draft-{uuid.uuid4().hex}"
        )
        temp_path.write_text(text)
        if self.exists() or not self._files.rename(temp_path._path, self._path):
            raise FileExistsError(f"{self} was written by another run")

    def temporary_child(self, prefix: str) -> StoragePath:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        self._files.mkdirs(child._path)
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def short_lived_child(self) -> Iterator[StoragePath]:
        """Yield a unique child path that is deleted when the context exits."""
        child = self / uuid.uuid4().hex
        try:
            yield child
        finally:
            self._files.delete(child._path, True)
