"""Vector sums over the rows of a table, for iterative solvers that scan the same summary many times."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime import distribute_library

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]
"""A function that computes the partial sum for one record batch."""


def total(table: DataFrame | pa.Table, part: BatchAggregator, size: int) -> np.ndarray:
    """Sum ``part(batch)``, a vector of length ``size``, over all batches of a DataFrame or Arrow table.

    Each task pre-aggregates its batches, and only one value per position is collected to the driver.
    """
    if isinstance(table, pa.Table):
        return sum(map(part, table.to_batches()), np.zeros(size))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(map(part, batches), np.zeros(size))
        positions = np.flatnonzero(sums)
        yield pa.record_batch({"position": positions, "value": sums[positions]})

    distribute_library(table.sparkSession)
    partial_sums_df = table.mapInArrow(sum_partition, "position bigint, value double")
    totals = (
        partial_sums_df.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = np.zeros(size)
    sums[totals["position"].to_numpy()] = totals["value"].to_numpy()
    return sums
