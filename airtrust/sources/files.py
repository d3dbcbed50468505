"""Helpers for small files and directories on any Hadoop file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A directory for marker files, manifests or model cards. Table data goes through Spark's own writers."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every executor."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    @property
    def qualified_path(self) -> str:
        """The fully qualified path without percent-encoding, as Spark's readers and writers expect."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a single file rather than a directory, as an input table's path may be."""
        fs, path = self._locate()
        return fs.getFileStatus(path).isFile()

    def holds(self, name: str) -> bool:
        return (self / name).exists()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        fs, path = self._locate()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def read_text(self, name: str) -> str:
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        fs, path = (self / name)._locate()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Returns False if it already exists."""
        if self.holds(name):
            return False
        temp_name = f"{name}.{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        fs, path = (self / temp_name)._locate()
        return fs.rename(path, (self / name)._locate()[1])

    def create_until_exit(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion when the application exits."""
        fs, path = self._locate()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    @contextmanager
    def staging(self, *markers: str) -> Iterator["Folder"]:
        """Yield a new staging subdirectory that is deleted on success and kept for recovery on failure.

        The ``markers`` are deleted first, so a partially deleted directory is never mistaken for a complete one.
        """
        staging_dir = self / uuid.uuid4().hex
        yield staging_dir
        for target in (*(staging_dir / marker for marker in markers), staging_dir):
            fs, path = target._locate()
            fs.delete(path, True)
