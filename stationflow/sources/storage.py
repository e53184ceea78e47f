"""Directory listing and small metadata file I/O for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from stationflow.errors import AlreadyExistsError


class StoragePath:
    """A Hadoop file system path, used for listings and metadata but never for reading or writing table rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it for input files."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of a file, a directory tree, or all matches of a glob pattern."""
        matches = self._file_system.globStatus(self._path) or []
        return sum(
            self._file_system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def children(self) -> list[str]:
        """Return sorted entry names, excluding ``_*`` and ``.*``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._path)

    def discard_at_exit(self) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._file_system.deleteOnExit(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename newly written output to ``target``, which must not already exist."""
        if target.exists():
            raise AlreadyExistsError(f"{target} already exists")
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_bytes(self) -> bytes:
        """Read a small file into memory."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = (
            StoragePath(self.spark, self._text.rpartition("/")[0])
            / f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._file_system.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        """Create a small JSON file atomically using ``write_bytes``."""
        self.write_bytes(json.dumps(content, indent=1).encode())


class ScratchFolder(StoragePath):
    """A temporary directory created under ``parent`` and deleted on application exit unless discarded earlier."""

    def __init__(self, parent: StoragePath) -> None:
        super().__init__(parent.spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self.make_folder()
        self.discard_at_exit()

    def discard(self) -> None:
        """Delete the directory immediately. Call only when nothing will read from it again."""
        self._file_system.delete(self._path, True)
