"""Hadoop FileSystem directory helpers and scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tidelog.session import is_local_mode

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Use one scratch root per application, so a killed application leaves only one directory behind.
_scratch_roots: dict[tuple[str, str], str] = {}


@dataclass
class _Ownership:
    """Whether a directory tree contains only this run's files. Shared by all its folders."""

    made_here: bool = False


class Folder:
    """A directory that tracks whether the current run owns it.

    Only folders created by `new_child`, and their descendants, are owned (`made_here`). Moving
    pre-existing files into a folder clears its ownership. `remove` rejects unowned folders, so a
    job cannot delete its inputs.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._origin = _Ownership()

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of an entry in a folder")
        return self._at(f"{self.path}/{name}", self._origin)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    @property
    def made_here(self) -> bool:
        return self._origin.made_here

    def new_child(self, label: str) -> Folder:
        """Create a uniquely named subdirectory owned by this run."""
        child = self / f"{label}_{uuid.uuid4().hex}"
        if not self._files.mkdirs(child._location):
            raise OSError(f"could not create {child.path}")
        return self._at(child.path, _Ownership(made_here=True))

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def move_to(self, destination: Folder) -> Folder:
        """Rename to `destination` without overwriting, and return the moved folder."""
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self.made_here:
            destination._origin.made_here = False
        self._files.mkdirs(destination._location.getParent())
        if not self._files.rename(self._location, destination._location):
            raise OSError(f"could not move {self.path} to {destination.path}")
        return self._at(destination.path, self._origin)

    def remove(self, *, at_exit: bool = False) -> None:
        """Delete a directory owned by this run, either immediately or on application exit."""
        if not self.made_here:
            raise PermissionError(
                f"{self.path} was not made by this run and is not removed"
            )
        if at_exit:
            self._files.deleteOnExit(self._location)
        else:
            self._files.delete(self._location, True)

    def read_text(self, name: str) -> str:
        stream = self._files.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_file = self / f".draft_{uuid.uuid4().hex}"
        stream = self._files.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def stamp_in_order(self, names: list[str]) -> None:
        """Set increasing modification times so a file stream reads the files in this order."""
        base_ms = int(time.time() * 1000) - len(names)
        for offset, name in enumerate(names):
            self._files.setTimes((self / name)._location, base_ms + offset, -1)

    def _at(self, path: str, ownership: _Ownership) -> Folder:
        folder = Folder(self.spark, path)
        folder._origin = ownership
        return folder

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a directory on shared storage that is deleted on application exit."""
    shared_dir = _shared_dir(spark)
    cache_key = spark.sparkContext.applicationId, shared_dir
    if cache_key not in _scratch_roots:
        root = Folder(spark, shared_dir).new_child("tidelog")
        root.remove(at_exit=True)
        _scratch_roots[cache_key] = root.path
    return Folder(spark, _scratch_roots[cache_key]).new_child(label)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a scratch directory for one job and delete it when the block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(
    rows: DataFrame,
    label: str,
    partition_by: str | None = None,
    within: Folder | None = None,
) -> DataFrame:
    """Write a DataFrame to shared scratch storage, or `within` a workspace, and read it back.

    This truncates the lineage in a way that survives executor loss, isolates the rows from later
    source changes, and gives Spark accurate size statistics. A join can then broadcast a small
    result or split skewed partitions, which Spark cannot do when the join is adjacent to an
    aggregation on the same key.
    """
    folder = (
        within.new_child(label)
        if within
        else create_scratch_folder(rows.sparkSession, label)
    )
    path = (folder / "rows").path
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _shared_dir(spark: SparkSession) -> str:
    path = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if path:
        return path
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
