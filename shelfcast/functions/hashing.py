"""Deterministic hash bucketing based only on a row's key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring


def hash_bucket(key: Column, num_buckets: int, seed: int) -> Column:
    """Return a zero-based bucket id: the first 32 bits of ``MD5("<seed>|<key>")`` modulo ``num_buckets``.

    MD5 makes the result reproducible across engines and independent of row order and partitioning.
    Returns null for a null key.
    """
    digest = md5(concat(lit(f"{seed}|"), key.cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )
