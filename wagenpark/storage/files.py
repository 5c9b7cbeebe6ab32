"""File utilities for any Hadoop-compatible file system (HDFS, an object store or local)."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A path and its Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Check whether a file or directory exists at the path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Check whether the path is a file."""
        return self._files.isFile(self._path)

    def matching_names(self) -> list[str]:
        """Expand the path as a glob and return the matching names in sorted order."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path) or ()
        ]

    def last_matching_name(self) -> str | None:
        """Return the last of `matching_names` without fetching the others from the JVM."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._path.getParent(), f".draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(f"another writer has created {self._path.toString()}")

    def create_folder_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._create_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def folder_for_block(self) -> Iterator[None]:
        """Create a new directory that is deleted when the `with` block exits."""
        self._create_new_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def _create_new_folder(self) -> None:
        """Create the directory, failing if the path exists so that cleanup never deletes pre-existing data."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)


class CommitLog:
    """A directory of versioned JSON entries. The latest is the current state; adding one is a job's commit point."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the version and content of the latest entry, or `(0, {})` if the log is empty."""
        name = Location(
            self._spark, f"{escape_glob(self.path)}/[0-9]*.json"
        ).last_matching_name()
        if name is None:
            return 0, {}
        return int(name.removesuffix(".json")), json.loads(
            Location(self._spark, f"{self.path}/{name}").read_text()
        )

    def add(self, entry: dict[str, Any], after: int | None = None) -> None:
        """Append an entry. Given `after`, the version last read, fail if another writer has committed since."""
        version = (self.latest()[0] if after is None else after) + 1
        Location(self._spark, f"{self.path}/{version:010d}.json").create_text(
            json.dumps(entry, indent=1)
        )
