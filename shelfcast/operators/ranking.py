"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.functions.nested import array_literal
from shelfcast.runtime import cached, checkpoint_rows


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row index, ``place``, in the given order, and the total row count.

    Rows are range-partitioned, then sorted and numbered within each partition. Only each
    partition's first ID and row count are collected, to compute its offset. End ``order_by`` with
    a unique key so that ties can be split across partitions.
    """
    # Cache because range partitioning reads its input twice, first to sample the range bounds.
    # Checkpoint to keep the numbering stable, since every action would otherwise resample them.
    with cached(df):
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        id_cols = {
            "_range": spark_partition_id(),
            "_number": monotonically_increasing_id(),
        }
        numbered_df = checkpoint_rows(sorted_df.withColumns(id_cols))
    partition_stats = sorted(
        numbered_df.groupBy("_range").agg(F.min("_number"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += n_rows
    row_index = col("_number") + array_literal(offsets, "bigint")[col("_range")]
    return (
        numbered_df.withColumn("place", row_index).drop("_range", "_number"),
        total_rows,
    )
