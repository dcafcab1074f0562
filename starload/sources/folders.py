"""Small-file operations through the Hadoop FileSystem API, using Spark's configuration and credentials."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path)

    def holds(self, child: str) -> bool:
        return self._system.exists(self._child(child))

    def make(self, child: str) -> None:
        self._system.mkdirs(self._child(child))

    def names(self, child: str) -> list[str]:
        """Return the sorted entry names in subfolder `child`, skipping hidden and marker files as Spark does."""
        path = self._child(child)
        if not self._system.exists(path):
            return []
        names = (status.getPath().getName() for status in self._system.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, child: str) -> int:
        """Return the total size in bytes of all files under `child`."""
        return self._system.getContentSummary(self._child(child)).getLength()

    def delete(self, child: str) -> None:
        self._system.delete(self._child(child), True)

    def read_text(self, child: str) -> str:
        stream = self._system.open(self._child(child))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, child: str, content: str) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        target = self._child(child)
        temp_path = self._make_path(target.getParent(), f"_{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def _child(self, child: str):
        return self._make_path(self._path, child)
