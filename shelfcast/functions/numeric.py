"""Finiteness checks and strict numeric parsing."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, when

from shelfcast.functions.statistics import quoted

# Spark's casts also accept padding, "NaN", "Infinity" and suffixes such as "1d". Restricting input to
# these characters allows only decimal digits with an optional sign, decimal point and exponent.
_PATTERNS = {
    "int": r"\A[0-9+-]+\z",
    "bigint": r"\A[0-9+-]+\z",
    "double": r"\A[0-9.eE+-]+\z",
}

TEXT_TYPES = (*_PATTERNS, "string")
"""The types that a string can be parsed as, narrowest first."""


def is_finite(value: Column | str) -> Column:
    """Return true for a finite number, false for NaN or infinity, and null for null input.

    Implemented as a range predicate so that it is pushed down to Parquet scans; Spark sorts NaN
    above every other value.
    """
    max_double = sys.float_info.max
    if isinstance(value, str):
        return expr(
            f"{quoted(value)} >= {-max_double}D AND {quoted(value)} <= {max_double}D"
        )
    return value.between(-max_double, max_double)


def parse_text(text: Column, data_type: str) -> Column:
    """Parse a string as one of ``TEXT_TYPES``, returning null if it is malformed or out of range."""
    if data_type == "string":
        return text
    return when(text.rlike(_PATTERNS[data_type]), text.try_cast(data_type))


def narrowest_type_index(text: Column) -> Column:
    """Return the ``TEXT_TYPES`` index of the narrowest type that can hold ``text``, or null for null input."""
    # Failed casts are slow, so use a range check to distinguish int from bigint.
    overflows_int = ~parse_text(text, "bigint").between(-(2**31), 2**31 - 1)
    return coalesce(
        overflows_int.cast("int"),
        when(parse_text(text, "double").isNotNull(), TEXT_TYPES.index("double")),
        when(text.isNotNull(), TEXT_TYPES.index("string")),
    )
