"""A minimal path wrapper around the Hadoop FileSystem API."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from pyspark.sql import SparkSession

from claimsift.errors import MissingInputError, OutputConflictError

_log = logging.getLogger(__name__)


class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def require(self, description: str) -> Location:
        """Return this location, or raise ``MissingInputError`` if it does not exist."""
        if not self.exists():
            raise MissingInputError(
                f"Cannot find {description}: '{self.path}' does not exist."
            )
        return self

    def names(self) -> list[str]:
        """Names of the entries of this folder; none if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return [entry.getPath().getName() for entry in entries]

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or below this location."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def n_files(self) -> int:
        """Return the number of files at or below this location."""
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of each file in this folder."""
        for entry in self._file_system.listStatus(self._hadoop_path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                yield from (
                    (f"{name}/{path}", size) for path, size in (self / name).files()
                )
            else:
                yield name, entry.getLen()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish(self, write_fn: Callable[[Location], None]) -> None:
        """Call ``write_fn`` on a hidden sibling staging path, then rename it to this location.

        Readers never see partial output, provided that the file system's rename is atomic.
        """
        staging = Location(self.spark, self._hadoop_path.getParent().toString() or ".")
        staging /= f"_staging-{uuid.uuid4().hex}"
        try:
            write_fn(staging)
            if self.exists() or not self._file_system.rename(
                staging._hadoop_path, self._hadoop_path
            ):
                raise OutputConflictError(
                    f"Another run has written '{self.path}' meanwhile."
                )
        finally:
            self._file_system.delete(staging._hadoop_path, True)
        _log.info("Stored %s", self.path)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, parent: Location):
        super().__init__(parent.spark, parent / f"claimsift-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
