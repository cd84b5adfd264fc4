"""Streaming deduplication of rows redelivered by a queue."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep the first row for each key, dropping exact duplicates no matter how late they arrive.

    ``dropDuplicates`` shuffles every row to the task that holds its key's state, so a heavily
    duplicated key causes skew. Streaming does not allow an aggregation before it, so each task
    first deduplicates its own batches with Arrow. Pass only the required columns.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_columns
    )
