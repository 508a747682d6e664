"""File operations for tables, using the same Hadoop FileSystem as Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from functools import cache

from pyspark.sql import SparkSession


@cache
def _java_class(jvm, name: str):
    return getattr(jvm, name)


class StorageDirectory:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._as_path = _java_class(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(f"{self.path}/")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._location.getFileSystem(hadoop_conf)

    @property
    def address(self) -> str:
        """The directory's fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def child(self, name: str) -> StorageDirectory:
        """Return the subdirectory with the given name."""
        child = copy(self)
        child.path = f"{self.path}/{name}"
        child._location = self._as_path(child.path)
        return child

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """List file and subdirectory names in sorted order, without recursing."""
        if not self.exists():
            return []
        # Join the paths in the JVM to avoid several Py4J calls per file.
        jvm = self.spark._jvm
        statuses = self._files.listStatus(self._location)
        paths = _java_class(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            _java_class(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not already exist."""
        self._rename(self._location, self._as_path(path))

    def read_text(self, name: str) -> str:
        """Read a small file in the directory as text."""
        stream = self._files.open(self._as_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically; fail if it already exists."""
        temp_path = self._as_path(f"{self.path}/_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._rename(temp_path, self._as_path(f"{self.path}/{name}"))

    @contextmanager
    def workspace(self) -> Iterator[StorageDirectory]:
        """Yield a temporary subdirectory that is deleted on exit unless the block raises."""
        temp_dir = self.child(uuid.uuid4().hex)
        temp_dir.create()
        yield temp_dir
        self._files.delete(temp_dir._location, True)

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(
                f"Could not rename {source.toString()} to {target.toString()}"
            )
