"""Build a sorted index of WARC captures using an external merge sort.

Each archive is read once into a run of captures sorted by URL key and timestamp. All runs are
range-partitioned on the same splitters, Spark shuffles the segments of each range together, and a loser
tree merges them. Splitters include the timestamp, archive and offset, so the captures of a hot URL can
span multiple partitions instead of skewing one.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import to_list_array, run_offsets
from shelfcast.llm.warc import CAPTURE_SCHEMA, read_archive_files, iter_archives
from shelfcast.runtime import checkpoint_rows

Item = TypeVar("Item")

CAPTURES_PER_MERGE = 100_000

_ENTRY_SCHEMA = f"url_key string, timestamp string, {CAPTURE_SCHEMA}"
_RUN_SCHEMA = f"run array<struct<{_ENTRY_SCHEMA}>>"
_SORT_COLUMNS = ["url_key", "timestamp", "archive", "offset"]
_SAMPLES_PER_MERGE = 16
_URL_PATTERN = re.compile(
    r"[^:/?#]*://(?:[^/?#]*@)?(?:www\d*\.)?"
    r"(?P<host>[^/?#]*?)(?::(?:80|443|(?P<port>\d*)))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)


def capture_histories(
    spark: SparkSession, folder: str, captures_per_merge: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Return one row per capture in the archives under ``folder``, ranked by URL key and timestamp.

    ``position`` is the 0-based global row number and ``capture_number`` is the 1-based row number within
    each ``url_key``. Ties are broken by archive and offset. Captures without a URL share the empty key.
    The remaining columns match ``read_archives``, excluding the payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))
    runs = checkpoint_rows(
        read_archive_files(spark, folder).mapInArrow(
            partial(_build_sorted_runs, schema), _RUN_SCHEMA
        )
    )
    segments = runs.mapInArrow(
        partial(_partition_runs, _sample_range_bounds(runs, captures_per_merge)),
        f"part int, {_RUN_SCHEMA}",
    )
    merged_schema = f"{_ENTRY_SCHEMA}, part int, position bigint, capture_number bigint"
    merged = checkpoint_rows(
        segments.groupBy("part").applyInArrow(_merge, merged_schema)
    )

    # One row per partition, holding the offsets that convert its local row numbers to global ones.
    partition_offsets = broadcast(_compute_partition_offsets(merged))
    key_offset = when(
        col("url_key") == col("first_key"), col("same_key_before")
    ).otherwise(0)
    global_row_numbers = {
        "position": col("position") + col("before"),
        "capture_number": col("capture_number") + key_offset,
    }
    return (
        merged.join(partition_offsets, "part")
        .withColumns(global_row_numbers)
        .drop(*partition_offsets.columns)
    )


def url_key(url: str | None) -> str:
    """Canonicalise a URL to a SURT-style sort key, such as ``com,example)/path?a=1&b=2``.

    Case, scheme, user info, ``www``, default ports, query parameter order and the fragment are ignored.
    """
    url = (url or "").lower()
    if not (match := _URL_PATTERN.fullmatch(url)):
        return url
    host, port, path, query = match.groups()
    authority = ",".join(reversed(host.strip(".").split("."))) + (
        f":{port}" if port else ""
    )
    return f"{authority}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def merge_runs(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """K-way merge sorted runs using a loser tree. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison, so advancing the winning run only updates
    the path from its leaf to the root, at one comparison per level.
    """
    iterators = [iter(run) for run in runs]

    def next_entry(run_idx: int) -> tuple:
        return next(
            ((False, item, run_idx) for item in iterators[run_idx]),
            (True, None, run_idx),
        )

    if not iterators:
        return
    winners = [None] * len(iterators) + [
        next_entry(run_idx) for run_idx in range(len(iterators))
    ]
    losers = [None] * len(iterators)
    for node in range(len(iterators) - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, item, run_idx = winners[1]
    while not is_exhausted:
        yield item
        winner = next_entry(run_idx)
        node = run_idx + len(iterators)
        while node := node // 2:
            if losers[node] < winner:
                losers[node], winner = winner, losers[node]
        is_exhausted, item, run_idx = winner


def _build_sorted_runs(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    url_idx, date_idx = (schema.get_field_index(name) - 2 for name in ("url", "date"))
    for records in iter_archives(batches):
        entries = [
            (
                url_key(record[url_idx]),
                re.sub(r"\D", "", record[date_idx]),
                *record[:-1],
            )
            for record in records
        ]
        entries.sort(key=lambda entry: entry[: len(_SORT_COLUMNS)])
        yield pa.record_batch({"run": pa.array([entries], pa.list_(pa.struct(schema)))})


def _sample_range_bounds(runs: DataFrame, captures_per_merge: int) -> list[tuple]:
    """Estimate bounds for balanced range partitions (at least one per core) from a fixed sample size per partition."""
    num_captures = runs.agg(F.sum(size("run"))).first()[0] or 1
    num_partitions = max(
        math.ceil(num_captures / captures_per_merge),
        runs.sparkSession.sparkContext.defaultParallelism,
    )
    sample = (
        runs.select(inline("run"))
        .select(*_SORT_COLUMNS)
        .sample(min(1.0, _SAMPLES_PER_MERGE * num_partitions / num_captures), seed=0)
    )
    keys = sorted(map(tuple, sample.collect()))
    step = max(1, len(keys) // num_partitions)
    return keys[step::step]


def _iter_sort_keys(entries: pa.StructArray) -> Iterator[tuple]:
    return zip(
        *(
            entries.field(name).to_numpy(zero_copy_only=False).tolist()
            for name in _SORT_COLUMNS
        )
    )


def _partition_runs(
    splitters: list[tuple], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["run"]:
            partition_ids = np.array(
                [bisect_right(splitters, key) for key in _iter_sort_keys(run.values)],
                np.int32,
            )
            offsets = run_offsets(partition_ids)
            yield pa.record_batch(
                {
                    "part": partition_ids[offsets[:-1]],
                    "run": to_list_array(run.values, offsets),
                }
            )


def _merge(segments: pa.Table) -> pa.Table:
    """Merge the sorted segments of one partition and add partition-local row numbers."""
    runs = segments["run"].combine_chunks()
    entries = runs.flatten()
    offsets = (runs.offsets.to_numpy() - runs.offsets[0].as_py()).tolist()
    keys = [(*key, row_idx) for row_idx, key in enumerate(_iter_sort_keys(entries))]
    merged = list(
        merge_runs([keys[start:end] for start, end in zip(offsets, offsets[1:])])
    )
    capture_numbers = [
        number
        for _, captures in groupby(key[0] for key in merged)
        for number, _ in enumerate(captures, 1)
    ]
    return (
        pa.Table.from_struct_array(entries.take([key[-1] for key in merged]))
        .append_column("part", pa.repeat(segments["part"][0], len(merged)))
        .append_column("position", pa.array(range(len(merged))))
        .append_column("capture_number", pa.array(capture_numbers))
    )


def _compute_partition_offsets(merged: DataFrame) -> DataFrame:
    """For each partition, count the captures in preceding partitions, both in total and for its first URL key."""
    partition_stats = merged.groupBy("part").agg(
        count("*").alias("size"),
        F.min("url_key").alias("first_key"),
        F.max(struct("url_key", "capture_number")).alias("last"),
    )
    preceding_window = Window.orderBy("part").rangeBetween(
        Window.unboundedPreceding, -1
    )
    boundary_keys = partition_stats.withColumn(
        "before", zeroifnull(F.sum("size").over(preceding_window))
    ).selectExpr(
        "part",
        "before",
        "stack(2, first_key, 0L, last.url_key, last.capture_number) AS (first_key, handed_on)",
    )
    key_offset = zeroifnull(
        F.sum("handed_on").over(preceding_window.partitionBy("first_key"))
    )
    return (
        boundary_keys.withColumn("same_key_before", key_offset)
        .where("handed_on = 0")
        .drop("handed_on")
    )
