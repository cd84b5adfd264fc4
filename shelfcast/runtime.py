"""Spark session utilities for shared working directories, bounded collects and concurrent model fitting."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfcast.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_FITS = 4

_ROWS_PER_RECORD = 1_000
_LIBRARY_ARCHIVE = "shelfcast-library.zip"
_LIBRARY_UPLOAD_LOCK = threading.Lock()


class TooLargeError(ValueError):
    """Raised when an aggregated result is too large for a single process."""


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, named in ``spark.checkpoint.dir``.

    Only a local session, which runs on one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark).rstrip('/')}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Ship this package to Python workers once per application, so it does not need to be installed there.

    Does nothing when running from an archive, since that was already submitted with the job.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _LIBRARY_UPLOAD_LOCK:
        if not package_dir.is_dir() or any(
            path.endswith(_LIBRARY_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{new_work_folder(spark, 'library')}/{_LIBRARY_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_in_batches(rows: DataFrame, n_keys: int) -> tuple[DataFrame, DataFrame]:
    """Checkpoint ``rows`` as packed records and return the unpacked and packed DataFrames.

    A variant of ``checkpoint_rows`` for many narrow rows that are read often. Checkpoints serialise records
    individually, so each record packs many rows from one partition. Those rows share the first ``n_keys``
    column values, so packed records can be filtered on these keys. Every other column becomes an array.
    """

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_ids = np.zeros(batch.num_rows, np.int64)
            for key in batch.columns[:n_keys]:
                key_codes = key.dictionary_encode(
                    null_encoding="encode"
                ).indices.to_numpy()
                group_ids = np.unique_inverse(
                    group_ids * batch.num_rows + key_codes
                ).inverse_indices
            columns = batch.take(group_ids.argsort(kind="stable")).columns
            offsets = np.union1d(
                np.arange(0, batch.num_rows, _ROWS_PER_RECORD),
                np.bincount(group_ids).cumsum(),
            )
            keys = [key.take(offsets[:-1]) for key in columns[:n_keys]]
            arrays = [
                pa.ListArray.from_arrays(offsets, column) for column in columns[n_keys:]
            ]
            yield pa.record_batch(keys + arrays, names=batch.schema.names)

    distribute_library(rows.sparkSession)
    names = [f"_{i}" for i in range(len(rows.columns))]
    types = [field.dataType for field in rows.schema]
    schema = StructType(
        list(
            map(StructField, names, [*types[:n_keys], *map(ArrayType, types[n_keys:])])
        )
    )
    packed_df = checkpoint_rows(rows.toDF(*names).mapInArrow(pack_batches, schema))
    unpacked_df = packed_df.selectExpr(
        *names[:n_keys], f"inline(arrays_zip({', '.join(names[n_keys:])}))"
    )
    return unpacked_df.toDF(*rows.columns), packed_df.toDF(*rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def collect_at_most(df: DataFrame, limit: int, description: str) -> pd.DataFrame:
    """Collect ``df`` to the driver, or raise ``TooLargeError`` if it has more than ``limit`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return table.to_pandas()


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as coefficients or scores, without using Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition an under-partitioned DataFrame to the default parallelism before expensive per-row work.

    Streams and inputs with more than half that many partitions are returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() * 2 > parallelism:
        return df
    return df.repartition(parallelism)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool, so one fit can use the executors while another is idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        # Wrap the function separately for each item so its thread gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
