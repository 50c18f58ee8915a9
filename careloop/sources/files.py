"""Path utilities for any file system Spark supports, and staged overwrites of plain output directories."""

from __future__ import annotations

import time
from collections.abc import Sequence
from contextlib import closing
from datetime import timedelta
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter, SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know the session's default file system."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self) -> str | None:
        """Return the entry name that sorts last, if any. Remains fast for large directories."""
        sorted_entries = self._file_system.globStatus((self / "*")._hadoop_path)
        return (
            sorted_entries[len(sorted_entries) - 1].getPath().getName()
            if sorted_entries
            else None
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._file_system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def age(self) -> timedelta:
        """Return the time elapsed since this file was last modified."""
        return timedelta(
            seconds=time.time()
            - self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
            / 1000
        )

    def write_text(self, text: str) -> None:
        """Create a file exclusively. Exactly one concurrent writer succeeds; the others get ``FileExistsError``."""
        scheme, _, local_path = self.uri.partition(":")
        if scheme == "file":
            # Hadoop's local file system does not check for existence and create the file atomically.
            Path(local_path).parent.mkdir(parents=True, exist_ok=True)
            with open(local_path, "x", encoding="utf-8") as file:
                file.write(text)
            return
        try:
            with closing(self._file_system.create(self._hadoop_path, False)) as stream:
                stream.write(text.encode())
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.path) from error
            raise

    def move_to(self, target: Location) -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A uniquely named directory created by this run. The library never deletes any other kind."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._file_system.delete(self._hadoop_path, True)


def overwrite_folder(
    writer: DataFrameWriter,
    output: Location,
    name: str,
    by_partition: bool = False,
    outdated: Sequence[str] = (),
) -> str:
    """Write to ``output/name`` for external consumers and return that path.

    Files are written to a staging directory and moved into place once complete. They replace the whole
    directory or, with ``by_partition``, only the partitions written and those listed in
    ``outdated``. Replaced data is archived under ``output/_superseded``.
    """
    target = output / name
    staging_dir = ManagedFolder(output, "_staging")
    staged = staging_dir / name
    superseded = output / "_superseded" / uuid4().hex / name
    try:
        writer.save(staged.path)
        if by_partition and target.exists():
            for partition in outdated:
                (target / partition).move_to(superseded / partition)
            for partition in staged.names():
                _commit_staged_files(
                    staged / partition, target / partition, superseded / partition
                )
        else:
            _commit_staged_files(staged, target, superseded)
    finally:
        staging_dir.remove()
    return target.path


def _commit_staged_files(
    staged: Location, target: Location, superseded: Location
) -> None:
    if target.exists():
        target.move_to(superseded)
    staged.move_to(target)
