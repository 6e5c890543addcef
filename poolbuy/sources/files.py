"""Small-file access on any file system that the cluster is configured for.

PySpark has no API for this, so this module calls the Hadoop API through the session's JVM. No other module does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *parts: str) -> str:
    """Append ``parts`` to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length``, ``modificationTime`` and partition columns of each file Spark would read."""
    return spark.read.format("binaryFile").load(path).drop("content")


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of a path that may be relative or lack a scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def create_folder(self, path: str) -> None:
        """Create a folder and its parents. Raise ``FileExistsError`` if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._hadoop.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._hadoop.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_at_exit(self, folder: str) -> None:
        """Register a folder created by this application for deletion on exit."""
        self._hadoop.deleteOnExit(self._path(folder))

    def fingerprint(self, path: str) -> str:
        """Return a fingerprint that changes when any file at or under ``path`` is added, removed or rewritten."""
        status = self._hadoop.getFileStatus(self._path(path))
        if status.isFile():
            return f"{path} {status.getLen()} {status.getModificationTime()}"
        digest_df = list_files(self._spark, path).selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return f"{path} {digest_df.first()[0]}"
