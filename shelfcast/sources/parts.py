"""Write-once outputs that become visible only after they are committed."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import create_local_dataframe
from shelfcast.sources import files

_COMMIT_MARKER_DIR = "_finished"


@dataclass(frozen=True)
class PartFolder:
    """A directory of named parts, committed individually so that an interrupted job can resume.

    Each attempt writes to a unique directory, then commits by moving a small marker file that points
    to that directory into place. A failed attempt leaves no commit marker and is never read. Data
    files are never renamed, overwritten or deleted, so this is also safe on object stores. Assumes
    a single writer at a time.
    """

    spark: SparkSession
    path: str

    def find(self, name: str) -> str | None:
        """Return the part's path if committed, else ``None``. The cost is independent of the number of parts."""
        marker = f"{self.path}/{_COMMIT_MARKER_DIR}/{name}"
        return (
            f"{self.path}/{files.read_text(self.spark, marker)}"
            if files.exists(self.spark, marker)
            else None
        )

    def finished(self) -> dict[str, str]:
        """Return the paths of all committed parts, keyed and sorted by name."""
        return {
            name: self.find(name)
            for name in files.list_names(
                self.spark, f"{self.path}/{_COMMIT_MARKER_DIR}"
            )
        }

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write and commit the part with ``write_fn`` unless it is already committed, and return its path."""
        if path := self.find(name):
            return path
        attempt_dir = f"{name}.{uuid.uuid4().hex}"
        path = f"{self.path}/{attempt_dir}"
        write_fn(path)
        files.write_text(self.spark, f"{path}/_marker", attempt_dir)
        files.rename(
            self.spark, f"{path}/_marker", f"{self.path}/{_COMMIT_MARKER_DIR}/{name}"
        )
        return path


class PartSequence:
    """A sequence of parts numbered from 1. Finding the latest part or appending needs no directory listing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._parts = PartFolder(spark, path)
        self._count, self._latest = 0, None

    def latest(self) -> str | None:
        """Return the path of the latest part, using exponential search from the last known part."""
        step = 1
        while step:
            if path := self._parts.find(_format_part_name(self._count + step)):
                self._count, self._latest, step = self._count + step, path, 2 * step
            else:
                step //= 2
        return self._latest

    def append(self, write_fn: Callable[[str], None]) -> str:
        """Write and commit the next part with ``write_fn``, and return its path."""
        self.latest()
        return self._parts.write_once(_format_part_name(self._count + 1), write_fn)

    def paths(self) -> list[str]:
        """Return the paths of all committed parts, oldest first."""
        return list(self._parts.finished().values())


def read_parts(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_dataframe(spark, [], schema)
    )


def _format_part_name(part_number: int) -> str:
    return f"{part_number:012d}"
