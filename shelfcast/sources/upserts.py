"""A keyed Parquet table that supports upserts of updated, duplicate and out-of-order rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.parts import PartSequence, read_parts


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``.

    Uses an aggregation instead of a window: partial aggregation keeps one row per key in each task
    before the shuffle, so hot keys do not cause skew.
    """
    value_columns = [
        column
        for column in df.columns
        if column not in (*key_columns, *version_columns)
    ]
    latest_df = df.groupBy(*key_columns).agg(
        F.max(struct(*version_columns, *value_columns)).alias("latest")
    )
    return latest_df.select(*key_columns, "latest.*").select(*df.columns)


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the highest-version row for each key.

    Versions come from the data, so an older row never replaces a newer one, and upserts are
    idempotent and order-independent.

    Each upsert writes only its own rows to a new directory, which is merged with the others on read.
    Recent directories are compacted once there are more than ``max_changes``; an older one is included
    only when the newer ones add up to its size. Amortized write cost therefore scales with the batch
    rather than the table: a row is rewritten about once each time the data written after it doubles.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    version: tuple[str, ...]
    max_changes: int = 8

    def upsert(self, df: DataFrame) -> DataFrame:
        """Atomically upsert ``df`` into the table and return the batch as persisted."""
        manifest = self._live()

        def write_part(part_path: str) -> None:
            new_manifest = manifest | self._store(
                df.to(StructType.fromDDL(self.schema)), f"{part_path}/changes"
            )
            sizes = list(new_manifest.values())
            compact_from = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(sizes),
            )
            if len(recent_dirs := list(new_manifest)[compact_from:]) > self.max_changes:
                new_manifest = dict(
                    list(new_manifest.items())[:compact_from]
                ) | self._store(self._scan(recent_dirs), f"{part_path}/merged")
            files.write_text(
                self.spark, f"{part_path}/live.json", json.dumps(new_manifest)
            )

        return read_parts(
            self.spark, [f"{self._parts.append(write_part)}/changes"], self.schema
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key. Files are sorted by key, so key filters skip most data."""
        manifest = self._live()
        df = self._scan(manifest)
        return (
            get_latest_per_key(df, self.key, self.version) if len(manifest) > 1 else df
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories that new reads no longer need, for a retention job to delete."""
        candidate_paths = [
            f"{part_path}/{subdir}"
            for part_path in self._parts.paths()
            for subdir in ("changes", "merged")
        ]
        live_paths = {f"{self.path}/{directory}" for directory in self._live()}
        return [
            path
            for path in candidate_paths
            if path not in live_paths and files.exists(self.spark, path)
        ]

    @cached_property
    def _parts(self) -> PartSequence:
        return PartSequence(self.spark, self.path)

    def _live(self) -> dict[str, int]:
        """Read the current manifest, which maps live directories to their sizes in bytes, oldest first."""
        latest_path = self._parts.latest()
        return (
            json.loads(files.read_text(self.spark, f"{latest_path}/live.json"))
            if latest_path
            else {}
        )

    def _store(self, df: DataFrame, path: str) -> dict[str, int]:
        get_latest_per_key(df, self.key, self.version).sortWithinPartitions(
            *self.key
        ).write.parquet(path)
        return {path.removeprefix(f"{self.path}/"): files.size(self.spark, path)}

    def _scan(self, directories: Iterable[str]) -> DataFrame:
        return read_parts(
            self.spark,
            [f"{self.path}/{directory}" for directory in directories],
            self.schema,
        )
