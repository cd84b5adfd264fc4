"""Aggregate multiple overlapping subsets of a table in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.functions.statistics import alias_expressions

SUBSET = "subset"


def aggregate(
    df: DataFrame,
    group_keys: Sequence[Column],
    agg_exprs: Mapping[str, str],
    subsets: Sequence[Column] = (),
) -> DataFrame:
    """Group by ``group_keys`` and compute ``agg_exprs``, each of which must be a single SQL aggregate.

    With ``subsets``, returns one row per key and non-empty subset, indexed by the ``subset`` column.
    Each subset uses its own conditional aggregates, so subsets add no shuffle keys.
    """
    if not subsets:
        return df.groupBy(*group_keys).agg(*alias_expressions(**agg_exprs))
    subset_flags = {
        f"_in_subset_{subset_id}": condition
        for subset_id, condition in enumerate(subsets)
    }
    subset_structs = [
        when(
            bool_or(flag),
            struct(
                lit(subset_id).alias(SUBSET),
                *alias_expressions(
                    **{
                        name: f"{sql} FILTER (WHERE {flag})"
                        for name, sql in agg_exprs.items()
                    }
                ),
            ),
        )
        for subset_id, flag in enumerate(subset_flags)
    ]
    aggregated_df = (
        df.withColumns(subset_flags)
        .groupBy(*group_keys)
        .agg(array(*subset_structs).alias("_subsets"))
    )
    return aggregated_df.select("*", inline(array_compact("_subsets"))).drop("_subsets")
