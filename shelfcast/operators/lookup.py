"""A skew-aware left join to a large lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.functions.nested import make_struct
from shelfcast.runtime import checkpoint_rows

MAX_HOT_KEYS = 1000
"""Number of most frequent keys to broadcast. Any other key has less than ``1 / MAX_HOT_KEYS`` of the rows."""


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Add a struct ``output_col`` with the non-key columns of the matching ``lookup_df`` row, or null if unmatched.

    ``join_key`` must be unique in ``lookup_df``. Hot keys are resolved by a small broadcast join. Rows with
    hot or null keys are then salted by input partition, so they stay as evenly distributed in the shuffle join.
    """
    entries_df = lookup_df.select(
        col(join_key).alias("_key"),
        struct(*lookup_df.drop(join_key).columns).alias("_entry"),
    )
    key_counts_df = (
        df.where(isnotnull(join_key)).groupBy(col(join_key).alias("_hot_key")).count()
    )
    hot_keys_df = checkpoint_rows(
        key_counts_df.orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .drop("count")
    )
    hot_entries_df = entries_df.join(
        broadcast(hot_keys_df), col("_key") == col("_hot_key")
    ).drop("_key")
    hot_key_groups = hot_keys_df.unionByName(
        hot_entries_df, allowMissingColumns=True
    ).groupBy("_hot_key")
    hot_lookup_df = hot_key_groups.agg(
        first("_entry", ignorenulls=True).alias("_hot_entry")
    )

    hot_joined_df = df.join(
        broadcast(hot_lookup_df), col(join_key) == col("_hot_key"), "left"
    )
    salt = when(
        isnull(join_key) | isnotnull("_hot_key"), spark_partition_id() + 1
    ).otherwise(0)
    joined_df = hot_joined_df.withColumn(
        "_route", make_struct(key=col(join_key), lane=salt)
    ).join(
        entries_df.select(
            make_struct(key=col("_key"), lane=lit(0)).alias("_route"), "_entry"
        ),
        "_route",
        "left",
    )
    result_df = joined_df.withColumn(output_col, coalesce("_hot_entry", "_entry"))
    return result_df.drop("_route", "_hot_key", "_hot_entry", "_entry")
