"""File operations missing from the DataFrame API, for any file system that Spark can write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wraps the Hadoop file system for ``location``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._files.makeQualified(self._path(path)).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def names(self, directory: str, prefix: str) -> list[str]:
        """Return the sorted names in ``directory`` that start with ``prefix``, with the prefix removed."""
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._path(directory))
        )
        return sorted(
            name.removeprefix(prefix) for name in entry_names if name.startswith(prefix)
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, path: str) -> None:
        """Write ``text`` to a temporary file and rename it to ``path``, so readers never see a partial write."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def remove(self, directory: str) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._files.delete(self._path(directory), True)
