"""Lightweight file utilities for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching ``pattern``, relative to this path."""
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate in the JVM: fetching thousands of paths one by one over Py4J takes seconds.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\n")
        )

    def rename(self, name: str) -> None:
        """Rename this file or directory within its parent directory."""
        self.move_to(Location(self.spark, f"{self.path.rpartition('/')[0]}/{name}"))

    def move_to(self, target: "Location") -> None:
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def update_text(self, text: str) -> None:
        """Overwrite the file in place. Not atomic: an interrupted write may leave it truncated."""
        self._write(self._path, text.encode())

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.tmp")
        self._write(temp_path, content)
        if not self._fs.rename(temp_path, self._path):
            raise OSError(f"could not create {self.path}")

    def _write(self, hadoop_path, content: bytes) -> None:
        stream = self._fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


class ManagedFolder(Location):
    """A directory created by the current run. This library never deletes anything else."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._path)

    def remove(self, child: str = ".") -> None:
        self._fs.delete(self._hadoop_path(self._path, child), True)


def escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
