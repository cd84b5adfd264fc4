"""Read and write WARC archives of web pages, deduplicating large payloads on write."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_format,
    explode,
    expr,
    lit,
    sha1,
    struct,
    timestamp_add,
    timestamp_seconds,
    unhex,
    unix_seconds,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.frames import CHUNK_BYTES, Columns, map_chunks, salt
from shelfcast.llm.warc_format import build_compressed_record, gzip_member, read_records
from shelfcast.runtime import distribute_library
from shelfcast.sources import files

MIN_REVISIT_BYTES = 1000
"""Minimum payload size to deduplicate. Below this, a revisit record would save little space."""

ARCHIVE_BYTES = 64 << 20
"""Maximum uncompressed payload bytes per archive. This bounds the memory of the task that reads it."""

CAPTURE_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, page_id bigint, refers_to bigint, "
    "url string, date string, payload_digest string, payload_bytes bigint"
)
"""Schema of a record's metadata, excluding the payload."""

_RECORDS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    time_col: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int = 1,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written
    as a response and the others as revisit records. All rows with that id, including duplicate rows, are
    responses. Null ids sort lowest. Null HTML becomes an empty payload, a null URL an empty target URI,
    and a missing timestamp the Unix epoch. Spaces and control characters in URLs are percent-encoded.

    Each task rolls over to a new file after at most ``archive_bytes`` of payloads, regardless of partition
    size. Sizes are counted in whole chunks of ``CHUNK_BYTES``, and an oversized page counts as one chunk.
    Spark commits the files, so task retries leave no partial or duplicate output.
    """
    timestamp = coalesce(
        col(time_col).cast("timestamp") if time_col else lit(None),
        timestamp_seconds(lit(0)),
    )
    utc_timestamp = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    payloads_df = pages.select(
        struct(
            col("page_id").cast("bigint").alias("id"), "url", date.alias("date")
        ).alias("page"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumns({"digest": unhex(sha1("payload")), "salt": salt("page")})

    large_payloads_df = payloads_df.where(F.length("payload") >= min_revisit_bytes)
    salts = explode(collect_set("salt")).alias("salt")
    originals_df = large_payloads_df.groupBy("digest").agg(
        F.max("page").alias("original"), salts
    )
    records_df = payloads_df.join(originals_df, ["digest", "salt"], "left").selectExpr(
        "page", "payload", "if(original.id <=> page.id, NULL, original) AS original"
    )
    # The text writer passes bytes through and appends a line separator, which restores each chunk's last byte.
    chunks_df = map_chunks(
        records_df,
        ["payload"],
        partial(_serialize_without_last_byte, gzip_level),
        "records binary",
    )
    writer = chunks_df.select(col("records").cast("string")).write
    writer.option("maxRecordsPerFile", max(archive_bytes // CHUNK_BYTES, 1)).text(
        folder, "none", lineSep="\0"
    )
    for name in files.list_names(pages.sparkSession, folder):
        if name.endswith(".txt"):
            files.rename(
                pages.sparkSession,
                f"{folder}/{name}",
                f"{folder}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records from a folder's ``.warc`` and ``.warc.gz`` files.

    Returns the ``CAPTURE_SCHEMA`` columns plus ``payload``. A response's digest and size are computed
    from its payload. Page ids are null in archives from other writers. A corrupt archive fails the job.
    Each task holds one archive in memory at a time.
    """
    schema = StructType.fromDDL(f"{CAPTURE_SCHEMA}, payload binary")
    return read_archive_files(spark, folder).mapInArrow(
        partial(_read_partition, to_arrow_schema(schema)), schema
    )


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``path`` and binary ``content`` of each archive."""
    distribute_library(spark)
    return (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}")
        .select("path", "content")
    )


def iter_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """Yield a record iterator for each row of ``read_archive_files``.

    Each record is a tuple of the ``CAPTURE_SCHEMA`` fields followed by the payload.
    """
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            yield _iter_captures(path, memoryview(content.as_buffer()))


def _iter_captures(path: str, content: memoryview) -> Iterator[tuple]:
    try:
        for offset, length, record in read_records(content):
            yield path, offset, length, *record
    except ValueError as error:
        raise ValueError(f"{path}: {error}") from error


def _read_partition(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for records in iter_archives(batches):
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(batch_records, pa.struct(schema))
            )


def _serialize_without_last_byte(level: int, chunk: pa.RecordBatch) -> Columns:
    """Serialize a chunk's records into one binary value, dropping the trailing zero byte.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero,
    an empty member is appended first so that the dropped byte is always zero.
    """
    members = b"".join(
        build_compressed_record(**row, level=level) for row in chunk.to_pylist()
    )
    return [
        pa.array([(members + gzip_member(b"", level) if members[-1] else members)[:-1]])
    ]
