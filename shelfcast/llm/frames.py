"""Shared DataFrame utilities for the text operators: size-bounded chunking, row ids and key salting."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import lengths_to_offsets
from shelfcast.runtime import distribute_library

CHUNK_BYTES = 1 << 20
"""Bytes of text processed per chunk. A task's memory usage depends on this and on its longest text."""

NUM_SALTS = 4096
"""Number of salt buckets used to spread the rows of a skewed key."""

MAX_ID = 2**63 - 1

Columns = Sequence[np.ndarray | pa.Array]


def chunk_bounds(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes or list items. An oversized row gets its own slice."""
    sizes = (
        values.value_lengths()
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch cast to ``schema``. NumPy uint64 hashes are viewed as int64, as Spark has no unsigned types."""
    arrays = []
    for column, field in zip(columns, schema, strict=True):
        if isinstance(column, np.ndarray):
            column = pa.array(
                column.view(np.int64) if column.dtype == np.uint64 else column
            )
        arrays.append(column.cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Columns],
    ddl: str,
    limit: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``ddl`` by applying ``compute`` to chunks of ``source``, without a shuffle."""
    distribute_library(df.sparkSession)
    spark_schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for bounds in chunk_bounds(values, limit):
                yield to_record_batch(
                    compute(values[bounds]), arrow_schema
                ).to_struct_array()

    # Mark the UDF as nondeterministic so Spark doesn't re-evaluate it for every filter on its result.
    compute_udf = arrow_udf(compute_partition, spark_schema).asNondeterministic()
    result_col = temp_column_name()
    return flatten_struct(df.withColumn(result_col, compute_udf(source)), result_col)


def map_chunks(
    df: DataFrame,
    text_path: Sequence[str],
    compute: Callable[[pa.RecordBatch], Columns],
    output_schema: StructType | str,
) -> DataFrame:
    """Apply ``compute`` to each chunk and return its output rows. Chunks are sized by the field at ``text_path``."""
    distribute_library(df.sparkSession)
    spark_schema = (
        StructType.fromDDL(output_schema)
        if isinstance(output_schema, str)
        else output_schema
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bounds in chunk_bounds(
                pc.struct_field(batch.to_struct_array(), list(text_path))
            ):
                yield to_record_batch(compute(batch[bounds]), arrow_schema)

    return df.mapInArrow(compute_partition, spark_schema)


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"work_{uuid.uuid4().hex}"


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct column into top-level columns, overwriting any with the same name."""
    return df.withColumns(
        {name: col(struct_col)[name] for name in df.schema[struct_col].dataType.names}
    ).drop(struct_col)


def restore_input_rows(packed: DataFrame, **results: Column) -> DataFrame:
    """Unpack the original input columns from the ``row`` struct and add the ``results`` columns."""
    result_col = temp_column_name()
    result_struct = struct(*(column.alias(name) for name, column in results.items()))
    return flatten_struct(
        packed.select("row.*", result_struct.alias(result_col)), result_col
    )


def sortable_id(id_col: str) -> Column:
    """Cast the id to bigint, replacing nulls with ``MAX_ID`` so they sort last."""
    return coalesce(col(id_col).cast("bigint"), lit(MAX_ID))


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt in ``[0, NUM_SALTS)`` for spreading the rows of a skewed key."""
    return pmod(F.hash(*columns), lit(NUM_SALTS))


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-``key`` aggregates to each row, like a window function, but using a salted join to handle hot keys.

    The salt is derived from the ``salt_by`` column. The key must not be null.
    """
    salt_col = temp_column_name()
    salted = df.withColumn(salt_col, salt(salt_by))
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = salted.groupBy(key).agg(
        *agg_exprs, explode(collect_set(salt_col)).alias(salt_col)
    )
    return salted.join(aggregated, [key, salt_col]).drop(salt_col)
