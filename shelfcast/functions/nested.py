"""Arrays, maps, structs and ML vectors as SQL values."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat_ws,
    from_json,
    inline,
    lit,
    struct,
    transform,
    unwrap_udt,
)


def array_literal(values: Sequence, element_type: str) -> Column:
    """An array literal of any length and nesting, which Catalyst folds into one constant."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def map_literal(values: Mapping[str, object], value_type: str) -> Column:
    """A map literal with text keys."""
    return from_json(lit(json.dumps(values)), f"map<string, {value_type}>")


def make_struct(**fields: Column) -> Column:
    """A struct whose fields are named by the keywords."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def aggregate_to_rows(rows: DataFrame, records: Sequence[Column]) -> DataFrame:
    """One row for each struct of aggregates, all computed in a single pass over ``rows``."""
    return rows.agg(array(*records).alias("records")).select(inline("records"))


def nonzero_entries(vector: Column) -> Column:
    """The ``(position, value)`` pairs of a vector's non-zero values, without making it dense."""
    parts = unwrap_udt(vector)
    # A dense vector has no indices: its values stand at their own positions.
    entries = transform(
        parts["values"],
        lambda value, place: make_struct(
            position=coalesce(parts["indices"][place], place), value=value
        ),
    )
    return F.filter(entries, lambda entry: entry["value"] != 0)


def format_sparse_vector(vector: Column) -> Column:
    """A vector as space-separated ``position:value`` pairs, for formats that cannot hold vectors."""
    pairs = transform(
        nonzero_entries(vector),
        lambda entry: concat_ws(":", entry["position"], entry["value"]),
    )
    return array_join(pairs, " ")
