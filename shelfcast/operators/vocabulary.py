"""Fit vocabularies for categorical columns and apply string indexing or one-hot encoding.

Levels are indexed from 0 by descending frequency, with ties broken in code point order. Strings are
matched exactly, and the empty string is a valid level.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pandas as pd
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    format_string,
    inline,
    lit,
    nullif,
    raise_error,
    when,
)

from shelfcast.functions.nested import map_literal, make_struct
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.ranking import with_row_index
from shelfcast.runtime import TooLargeError, collect_at_most, create_local_dataframe

Levels = Mapping[str, tuple[str, ...]]
"""Maps each categorical column to its levels in index order."""

MAX_LOCAL_LEVELS = 100_000
"""Maximum number of levels to collect and serialise with tasks; larger vocabularies stay distributed."""


def index_column(column: str) -> str:
    """Return the name of the column that holds the level indices of ``column``."""
    return f"{column}_index"


def stack_levels(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``level`` rows, dropping null values."""
    return df.unpivot(list(keep_columns), list(columns), "column_name", "level").where(
        "level IS NOT NULL"
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``level`` for all columns in one pass."""
    return (
        stack_levels(df, columns)
        .groupBy("column_name", "level")
        .agg(count("*").alias("n_rows"))
    )


def rank_levels(counts: pd.Series) -> tuple[str, ...]:
    """Return the levels in index order: by descending row count, then by value."""
    return tuple(
        level
        for level, _ in sorted(counts.items(), key=lambda item: (-item[1], item[0]))
    )


def collect_counts(
    counts: DataFrame, columns: Sequence[str], max_levels: int = MAX_LOCAL_LEVELS
) -> dict[str, pd.Series]:
    """Collect ``count_levels`` output as one Series per column; raise ``TooLargeError`` above ``max_levels``."""
    counts_pdf = collect_at_most(counts, max_levels, "category levels").set_index(
        "level"
    )
    return {
        column: counts_pdf.n_rows[counts_pdf.column_name == column]
        for column in columns
    }


def with_indices(df: DataFrame, levels: Levels) -> DataFrame:
    """Add an index column per categorical column; null and unseen values get the index after the last level."""
    for column, labels in levels.items():
        indexer = StringIndexerModel.from_labels(
            list(labels), column, index_column(column), "keep"
        )
        df = indexer.transform(df)
    return df


@dataclass(frozen=True)
class Vocabulary:
    """The indexed levels of categorical columns of any cardinality.

    Attributes:
        table: Lookup table of ``column_name``, ``level``, ``level_index`` and ``n_rows``.
        sizes: The number of levels in each column.
        totals: The number of non-null values in each column.
        levels: A driver-side copy of the levels, or ``None`` if there are too many to collect.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    totals: Mapping[str, int]
    levels: Levels | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        max_local_levels: int = MAX_LOCAL_LEVELS,
    ) -> Vocabulary:
        """Count and index the levels of all columns at once; above ``max_local_levels``, rank them in Spark."""
        counts = count_levels(df, columns)
        try:
            local_counts = collect_counts(counts, columns, max_local_levels)
        except TooLargeError:
            return cls._from_large_counts(counts, columns)
        levels = {column: rank_levels(local_counts[column]) for column in columns}
        entries = [
            (column, level, index, local_counts[column][level])
            for column in columns
            for index, level in enumerate(levels[column])
        ]
        schema = "column_name string, level string, level_index int, n_rows bigint"
        sizes = {column: len(levels[column]) for column in columns}
        totals = {column: int(local_counts[column].sum()) for column in columns}
        return cls(
            create_local_dataframe(df.sparkSession, entries, schema),
            sizes,
            totals,
            levels,
        )

    @classmethod
    def _from_large_counts(
        cls, counts: DataFrame, columns: Sequence[str]
    ) -> Vocabulary:
        ranked_df, _ = with_row_index(counts, ["column_name", desc("n_rows"), "level"])
        offsets, sizes, totals = (dict.fromkeys(columns, 0) for _ in range(3))
        column_stats_df = ranked_df.groupBy("column_name").agg(
            F.min("place"), count("*"), F.sum("n_rows")
        )
        for column, *stats in column_stats_df.collect():
            offsets[column], sizes[column], totals[column] = stats
        index = col("place") - map_literal(offsets, "bigint")[col("column_name")]
        table = ranked_df.select(
            "column_name", "level", index.cast("int").alias("level_index"), "n_rows"
        )
        return cls(table, sizes, totals, None)

    def index(
        self, df: DataFrame, on_invalid: Literal["error", "keep", "skip"] = "error"
    ) -> DataFrame:
        """Add a ``<column>_index`` column for every column in the vocabulary.

        ``on_invalid`` controls how null and unseen values are handled: fail the job (``error``),
        assign the index after the last level (``keep``), or drop the row (``skip``).
        """
        if on_invalid not in ("error", "keep", "skip"):
            raise ValueError(f"unknown policy for invalid values: {on_invalid}")
        indexed = (
            self._join_indices(df)
            if self.levels is None
            else with_indices(df, self.levels)
        )
        for column, size in self.sizes.items():
            index = col(index_column(column))
            if on_invalid == "skip":
                indexed = indexed.where(index < size)
            elif on_invalid == "error":
                error_expr = raise_error(
                    format_string("%s has no level %s", lit(column), column)
                )
                indexed = indexed.withColumn(
                    index_column(column),
                    when(index < size, index).otherwise(error_expr),
                )
        return indexed

    def one_hot(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """One-hot encode each known value as a row of ``column_name``, ``width`` and ``hot_position``.

        ``k`` levels use ``k - 1`` indicators. The last level encodes as all zeros, so its position is null.
        """
        encodings = [
            make_struct(
                column_name=lit(column),
                width=lit(size - 1),
                level_index=col(index_column(column)).cast("int"),
            )
            for column, size in self.sizes.items()
        ]
        encoded_df = self.index(df, "keep").select(
            *keep_columns, inline(array(*encodings))
        )
        hot_position = nullif("level_index", "width").alias("hot_position")
        return encoded_df.where("level_index <= width").select(
            *keep_columns, "column_name", "width", hot_position
        )

    def _join_indices(self, df: DataFrame) -> DataFrame:
        """Join indices from the vocabulary table, handling hot keys and nulls separately to avoid skew."""
        for column, size in self.sizes.items():
            lookup_df = self.table.where(col("column_name") == column).select(
                col("level").alias(column), "level_index"
            )
            index = coalesce("_known.level_index", lit(size)).cast("double")
            df = (
                join_lookup(df, lookup_df, column, "_known")
                .withColumn(index_column(column), index)
                .drop("_known")
            )
        return df
