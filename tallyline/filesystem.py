"""File operations missing from the DataFrame API, for any file system that Spark can read."""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _natural_sort_key(name: str) -> tuple[str, str]:
    """Return a key that compares numbers by value, so Spark's part-20000 sorts before part-100000."""
    return re.sub(r"[0-9]+", lambda match: match[0].zfill(40), name), name


class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._handle = self._hadoop("fs.Path")(self.path)
        self._system = self._handle.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def make_folder(self) -> None:
        self._system.mkdirs(self._handle)

    def names(self) -> list[str]:
        """List the directory's entries in natural sort order, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )
        return sorted(
            (name for name in names if not name.startswith(("_", "."))),
            key=_natural_sort_key,
        )

    def move_to(self, target: Location) -> None:
        """Rename this path to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._system.mkdirs(target._handle.getParent())
        if not self._system.rename(self._handle, target._handle):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def merge_into(self, target: Location) -> None:
        """Move this directory's files into `target`, using a single rename if `target` does not exist yet."""
        if not target.exists():
            self.move_to(target)
        for name in self.names():
            (self / name).move_to(target / name)

    def remove(self) -> None:
        """Recursively delete this path. Intended for temporary directories created by the current run."""
        self._system.delete(self._handle, True)

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._handle).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        with closing(self._system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, parts: Iterable[str | bytes | Location]) -> None:
        """Create the file by concatenating strings, bytes and the contents of other files, in constant memory."""
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with closing(self._system.create(self._handle, False)) as output_stream:
            for part in parts:
                if not isinstance(part, Location):
                    output_stream.write(
                        bytearray(part.encode() if isinstance(part, str) else part)
                    )
                    continue
                with closing(part._system.open(part._handle)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    def _hadoop(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.{class_name}")
