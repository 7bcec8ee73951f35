"""File system utilities for any storage that Spark can access."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tidemark.session import get_shared_folder

_VALUE_FILE = "value.json"


class DataFile(NamedTuple):
    path: str
    size: int
    modified: int


class Folder:
    """A Hadoop path wrapper with the file operations that jobs need."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._published_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Folder:
        return Folder(self.spark, self.path.removesuffix(self.name) + name)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every node."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def row_groups(self) -> int:
        """Return the number of row groups in the Parquet file at this path."""
        parquet_reader = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return (
            parquet_reader.readFooter(self._files.getConf(), self._hadoop_path)
            .getBlocks()
            .size()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        )

    def data_files(self) -> list[DataFile]:
        """Recursively list the files at or under this path, skipping those that Spark's readers ignore."""
        files, pending_paths = [], [self._hadoop_path]
        while pending_paths:
            for status in self._files.listStatus(pending_paths.pop()):
                path = status.getPath()
                if (path_str := path.toString()).rpartition("/")[2].startswith(
                    ("_", ".")
                ) or path_str.endswith("._COPYING_"):
                    continue
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    files.append(
                        DataFile(
                            path_str, status.getLen(), status.getModificationTime()
                        )
                    )
        return sorted(files)

    def create(self) -> None:
        self._files.mkdirs(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def set_modified(self, name: str, epoch_millis: int) -> None:
        self._files.setTimes((self / name)._hadoop_path, epoch_millis, -1)

    def move_to(self, target: Folder) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(self._files.makeQualified(target._hadoop_path).getParent())
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not publish {target}; is another run writing to it?")

    @contextmanager
    def publishing(self, supersede: bool = False) -> Iterator[Folder]:
        """Yield a hidden sibling path for staging, and rename it to this path when the block succeeds.

        Readers never see partial output. Spark ignores files left by a failed attempt because
        the staging name starts with an underscore. With `supersede`, existing content is moved
        to the sibling folder `_superseded` just before the rename and kept as a backup.
        """
        staging = self.sibling(f"_draft-{uuid.uuid4().hex}")
        yield staging
        backup = self.sibling("_superseded") / f"{self.name}-{time.time_ns()}"
        if supersede and self.exists():
            self.move_to(backup)
        try:
            staging.move_to(self)
        finally:
            if supersede and not self.exists() and backup.exists():
                backup.move_to(self)
        self._published_here = True

    def withdraw(self) -> None:
        """Delete the content only if this instance published it. This is the library's only delete operation."""
        if self._published_here:
            self._files.delete(self._hadoop_path, True)
            self._published_here = False

    def write_json(self, name: str, value: Any) -> None:
        """Write a small JSON file, failing if it already exists."""
        stream = self._files.create((self / name)._hadoop_path, False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        stream = self._files.open((self / name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def settle(self, default: Any) -> Any:
        """Return the small JSON value stored at this path, initializing it to `default` if absent."""
        if self.exists():
            return self.settled()
        with self.publishing() as staging:
            staging.write_json(_VALUE_FILE, default)
        return default

    def settled(self) -> Any:
        return self.read_json(_VALUE_FILE)

    def require_unchanged(self, **settings: Any) -> None:
        """Persist a resumable job's settings on the first run, and raise if a later run's settings differ."""
        saved_settings = self.settle(settings)
        if saved_settings != settings:
            raise ValueError(
                f"cannot resume with {settings}: {self} records {saved_settings}"
            )


def resolve_output_folder(
    spark: SparkSession, job_name: str, output: str | None
) -> Folder:
    """Return the job's output folder: `output` if given, otherwise a unique path under the shared folder."""
    if output is not None:
        return Folder(spark, output)
    return (
        Folder(spark, get_shared_folder(spark))
        / "tidemark"
        / f"{job_name}-{uuid.uuid4().hex}"
    )
