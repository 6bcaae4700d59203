"""Utilities for small files and directories on any file system that Spark supports."""

from __future__ import annotations

import uuid
from functools import cached_property
from pathlib import Path
from typing import Self
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

type Location = str | Path | HadoopPath


class HadoopPath:
    """A path on local disk, HDFS or an object store, with a few ``pathlib``-like methods.

    PySpark has no file API of its own, so this wraps the Hadoop FileSystem API. It is intended for
    marker files, config files and directory listings; data is always read and written by Spark.
    """

    def __init__(self, spark: SparkSession, location: Location) -> None:
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self._location}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    def sibling(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self._location.removesuffix(self.name) + name)

    def qualified(self) -> HadoopPath:
        """Return the fully qualified path: absolute and including the file system scheme."""
        return HadoopPath(self.spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def mkdir(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str, modified_millis: int | None = None) -> OwnedPath:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self.sibling(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_path.move_to(self, modified_millis)
        return OwnedPath(self.spark, self)

    def new_child(self, prefix: str) -> OwnedPath:
        """Return a unique child path, named ``prefix`` plus a random suffix."""
        return OwnedPath(self.spark, self / f"{prefix}{uuid.uuid4().hex}")

    def move_to(
        self, destination: HadoopPath, modified_millis: int | None = None
    ) -> None:
        """Rename without overwriting, optionally setting the modification time first."""
        if self._fs.exists(destination._path):
            raise FileExistsError(str(destination))
        if modified_millis is not None:
            self._fs.setTimes(self._path, modified_millis, -1)
        if not self._fs.rename(self._path, destination._path):
            raise OSError(f"cannot move {self} to {destination}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedPath(HadoopPath):
    """A path created by the current run. Only these paths can be deleted."""

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def rewrite(self, text: str) -> None:
        self.remove()
        self.create_text(text)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def read_config_file(spark: SparkSession, location: Location) -> str:
    """Read a schema or template file from a local path or a file system URI."""
    location = str(location)
    url = urlsplit(location)
    if url.scheme in ("", "file"):
        # Bypass Hadoop's local file system, which rejects hand-edited files with a stale checksum.
        return Path(url.path if url.scheme else location).read_text(encoding="utf-8")
    if (
        url.scheme == "s3"
        and spark._jsc.hadoopConfiguration().get("fs.s3.impl") is None
    ):
        location = url._replace(scheme="s3a").geturl()
    return HadoopPath(spark, location).read_text()
