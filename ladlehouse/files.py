"""Folder listings and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk; it need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._path_type(self.resolve(name))

    def resolve(self, name: str) -> str:
        """Return the full path of an entry. A name with a URI scheme, such as hdfs:, is returned unchanged."""
        return name if urlsplit(name).scheme else f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List a subfolder's entries in sorted order, excluding hidden ones as Spark does."""
        if not self.holds(subfolder):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._child(subfolder))
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def make(self, subfolder: str) -> None:
        """Create a subfolder and any missing parents."""
        self._system.mkdirs(self._child(subfolder))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if the destination exists."""
        if self.holds(new_name):
            raise FileExistsError(f"{self.path}/{new_name}")
        if not self._system.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create an empty subfolder, yield its path and delete it on exit."""
        name = f"temporary-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield self.resolve(name)
        finally:
            self._system.delete(self._child(name), True)

    def read_file(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(content)
        self.move(temp_name, name)
