"""File operations used by commits, for any Hadoop-compatible file system the session can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def remove(self, folder: str) -> None:
        """Delete a folder recursively. Use only on folders created by the current run."""
        self._files.delete(self._path(folder), True)

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder written by the current run. The destination must not exist."""
        self._files.mkdirs(self._path(new_path).getParent())
        if self.exists(new_path) or not self._files.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"cannot rename {path} to {new_path}")

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._path(path)):
            raise FileExistsError(path)
