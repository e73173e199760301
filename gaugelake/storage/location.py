"""Utilities for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.name = self.path.rpartition("/")[2]

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        # Concatenate the paths in the JVM to avoid a slow Py4J round trip per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith((".", "_")))

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files in this directory and its subdirectories."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_json(self) -> Any:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        self.create_file(json.dumps(content).encode())

    def create_file(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. It must not already exist."""
        parent_dir = self.path.rpartition("/")[0]
        temp_file = Location(self.spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            temp_file._remove()
            raise FileExistsError(self.path)

    def new_temporary_folder(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        temp_dir.make_folder()
        temp_dir._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def _remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


class OwnedFiles:
    """Tracks the files and directories created by this run, the only ones it may delete."""

    def __init__(self) -> None:
        self._made: dict[str, Location] = {}

    def add(self, location: Location) -> None:
        self._made[location.path] = location

    def remove(self, location: Location) -> bool:
        """Delete ``location`` if this run created it, and return whether it was deleted."""
        owned_location = self._made.pop(location.path, None)
        if owned_location is not None:
            owned_location._remove()
        return owned_location is not None
