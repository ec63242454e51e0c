"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on local disk, HDFS or an object store. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: object) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark,
            self._system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, so that every node interprets it the same way."""
        return self._system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._hadoop_path)

    def require_absent(self) -> None:
        """Raise if this path exists, so that output from different runs is never overwritten or mixed."""
        if self.exists():
            raise FileExistsError(f"output folder already exists: {self}")

    def is_finished(self) -> bool:
        """Return whether this directory contains the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._hadoop_path)
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def read_text(self) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_file = self._hidden_sibling("draft")
        stream = self._system.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)

    def set_aside(self) -> None:
        """Free this path by moving any output from an interrupted run to a hidden sibling path."""
        if self.exists():
            self.rename(self._hidden_sibling("abandoned"))

    def rename(self, target: "Location") -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        """Delete this directory recursively. Use only on directories the caller created in the same run."""
        self._system.delete(self._hadoop_path, True)

    def _hidden_sibling(self, prefix: str) -> "Location":
        return self.parent / f"_{prefix}-{uuid.uuid4().hex}"
