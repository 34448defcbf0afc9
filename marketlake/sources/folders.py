"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Lists directories and reads and writes small text files. Does not support deletion."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._store.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._store.getFileStatus(self._path(path)).isDirectory()

    def names(self, pattern: str) -> list[str]:
        """Return the file and directory names matching a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        statuses = self._matches(pattern)
        return (
            statuses[len(statuses) - 1].getPath().getName() if len(statuses) else None
        )

    def signature(self, pattern: str) -> list[tuple[str, int, int]]:
        """Return each match's path, modification time and total size, for detecting rewrites."""
        return [
            (
                status.getPath().toString(),
                status.getModificationTime(),
                self._store.getContentSummary(status.getPath()).getLength(),
            )
            for status in self._matches(pattern)
        ]

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of all matching paths, including nested files."""
        return sum(size for _, _, size in self.signature(pattern))

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target = self._path(path)
        stream = self._store.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._store.exists(target) or not self._store.rename(temp_path, target):
            raise FileExistsError(path)

    def _matches(self, pattern: str):
        return self._store.globStatus(self._path(pattern)) or ()
