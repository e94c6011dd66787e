"""Hadoop FileSystem helpers for listing and moving paths and storing small JSON records."""

import json
import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path. Methods never overwrite, and delete only temporary directories."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, posixpath.dirname(self.path.rstrip("/")) or ".")

    @property
    def name(self) -> str:
        """The final path component."""
        return posixpath.basename(self.path.rstrip("/"))

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def fresh(self, prefix: str) -> "Location":
        """Return a unique child path with the given prefix."""
        return self / f"{prefix}-{uuid4().hex}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir = self.fresh(prefix)
        temp_dir.make_folder()
        try:
            yield temp_dir
        finally:
            temp_dir._file_system.delete(temp_dir._hadoop_path, True)

    def until_exit(self, prefix: str) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.fresh(prefix)
        temp_dir.make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return sorted names of non-hidden entries, or an empty list if the path is missing."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_json(self) -> dict:
        """Read a JSON record written by ``write_json``."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, record: dict) -> None:
        """Atomically write a JSON record to this path, which must not exist."""
        temp_file = self.parent.fresh("_draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
