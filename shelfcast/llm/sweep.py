"""Running aggregates over a globally sorted table, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, spark_partition_id, struct, when

from shelfcast.runtime import checkpoint_rows


def with_running_aggregates(
    df: DataFrame,
    order_cols: Sequence[str],
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running ``aggregate`` of each of the ``values``, ordered by ``order_cols`` and including the current row.

    The aggregate must be able to merge its own partial results, such as a sum or a maximum. The table
    is evenly range-partitioned, so a hot key in the leading sort columns is split by the later ones.
    Each partition is scanned independently, starting from one row that aggregates all preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them the same for both consumers and across retries.
    partitioned = checkpoint_rows(
        df.repartitionByRange(*order_cols).withColumn("range", spark_partition_id())
    )
    partition_totals = (
        partitioned.withColumns(values)
        .groupBy("range")
        .agg(*(aggregate(name).alias(name) for name in values))
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_totals = partition_totals.select(
        "range",
        struct(
            *(aggregate(name).over(preceding_window).alias(name) for name in values)
        ),
    )

    combined = partitioned.unionByName(
        prefix_totals.toDF("range", "carried"), allowMissingColumns=True
    ).repartition("range")
    is_input_row = isnull("carried")
    with_values = combined.withColumns(
        {
            name: when(is_input_row, values[name]).otherwise(col("carried")[name])
            for name in values
        }
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(is_input_row, *order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregated = with_values.withColumns(
        {name: aggregate(name).over(running_window) for name in values}
    )
    return aggregated.where(is_input_row).drop("range", "carried")
