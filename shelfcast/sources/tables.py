"""Batch and streaming readers for the Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfcast.sources import files

FILES_PER_BATCH = 10_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), files_per_batch)


def stream_parquet(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a single Parquet file, or a directory that may receive new files."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(path).schema
    )
    if files.is_file(spark, path):
        # The streaming file source only accepts directories and globs, so wrap the file name in a glob.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return reader.parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that processes each file once, in bounded micro-batches to limit rework after a restart.

    Overrides ``maxFileAge`` because by default Spark silently skips files over a week older than the newest.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
