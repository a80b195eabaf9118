"""Folder operations on any storage that Spark is configured for, using the Hadoop FileSystem API."""

import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    """Metadata operations on a folder: small text files, listings and sizes. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def create(self) -> None:
        self._files.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def subfolders(self, name: str = "") -> list[str]:
        statuses = self._files.listStatus(self._at(name))
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._files.globStatus(self._at(pattern)) or ()
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri()}/")
            for match in matches
        )

    def usage(self, *names: str) -> StorageUsage:
        """Return the total file count and size in bytes of the given subfolders."""
        summaries = [self._files.getContentSummary(self._at(name)) for name in names]
        return StorageUsage(
            sum(s.getFileCount() for s in summaries),
            sum(s.getLength() for s in summaries),
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            error_type = FileExistsError if self.exists(name) else OSError
            raise error_type(f"Cannot publish {self.path}/{name}")

    def remove(self, name: str) -> None:
        """Delete a subfolder recursively. Use only on folders that the caller created."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
