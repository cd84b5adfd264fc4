"""Define the feature vector layout and encode rows into feature vectors."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline, lit, when

from shelfcast.functions.nested import nonzero_entries
from shelfcast.functions.numeric import is_finite
from shelfcast.operators.binning import Edges, bin_column, with_bins
from shelfcast.operators.vocabulary import (
    Levels,
    collect_counts,
    index_column,
    count_levels,
    rank_levels,
    with_indices,
)
from shelfcast.spec import FEATURES, FeatureSpec

SCORABLE = "scorable"


@dataclass(frozen=True)
class FeatureLayout:
    """The feature encoding learned from training data, which stays fixed at scoring time.

    Predictors appear in the vector in spec order. A numeric predictor takes one position, unscaled. A
    categorical predictor is one-hot encoded with its last level dropped, so it takes none if it has a single level.
    A numeric predictor with ``edges`` is encoded as its bin index.
    """

    spec: FeatureSpec
    levels: Levels
    edges: Edges = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureLayout:
        """Learn the levels of all categorical columns in one pass over usable rows."""
        if not spec.categories:
            return cls(spec, {})
        counts = collect_counts(
            count_levels(df, spec.categories), spec.categories, spec.max_levels
        )
        return cls(
            spec, {column: rank_levels(counts[column]) for column in spec.categories}
        )

    @cached_property
    def features(self) -> list[tuple[str, str | None]]:
        """The ``(predictor, level)`` pair at each vector position; the level is ``None`` for numeric predictors."""
        return [
            (column, level)
            for column in self.spec.predictors
            for level in (self.levels[column][:-1] if column in self.levels else [None])
        ]

    @property
    def names(self) -> list[str]:
        """The feature name at each vector position: the column name, or ``column=level`` for a one-hot indicator."""
        return [
            column if level is None else f"{column}={level}"
            for column, level in self.features
        ]

    @property
    def width(self) -> int:
        return len(self.features)

    @property
    def is_binned(self) -> bool:
        return all(column in self.edges for column in self.spec.numbers)

    @property
    def codes(self) -> list[str]:
        """The column in the output of ``coded`` that holds each predictor's level index, bin index or raw value."""
        return [
            (
                index_column(column)
                if column in self.levels
                else bin_column(column) if column in self.edges else column
            )
            for column in self.spec.predictors
        ]

    def positions(self, predictor: str) -> range:
        """Return the range of vector positions that a predictor occupies."""
        predictors = self.spec.predictors[: self.spec.predictors.index(predictor) + 1]
        widths = [
            max(len(self.levels[column]) - 1, 0) if column in self.levels else 1
            for column in predictors
        ]
        return range(sum(widths[:-1]), sum(widths))

    def hot_position(self, category: str) -> Column:
        """Return the position of a category's active one-hot indicator for rows from ``index``; null if none is set."""
        index = col(index_column(category)).cast("int")
        positions = self.positions(category)
        return when(index < len(positions), index + positions.start)

    def index(self, df: DataFrame) -> DataFrame:
        """Add the level indices and a ``scorable`` flag, true if all numeric values are finite and all levels known."""
        self.spec.check_predictors(df)
        conditions = [is_finite(column) for column in self.spec.numbers]
        conditions += [
            col(index_column(column)) < len(vocab)
            for column, vocab in self.levels.items()
        ]
        is_scorable = reduce(operator.and_, conditions).eqNullSafe(True)
        return with_indices(df, self.levels).withColumn(SCORABLE, is_scorable)

    def coded(self, df: DataFrame) -> DataFrame:
        """Add ``scorable`` and the ``codes`` columns, a much more compact equivalent of the feature vector."""
        return with_bins(self.index(df), self.edges)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add ``scorable`` and the ``features`` vector that MLlib estimators and models accept.

        Unscorable rows are not dropped and do not fail the job. They get a placeholder
        vector, which must not be used.
        """
        return self.assemble(self.coded(df), [*df.columns, SCORABLE], col(SCORABLE))

    def assemble(
        self, coded_df: DataFrame, keep: Sequence[str], is_scorable: Column
    ) -> DataFrame:
        """Assemble the ``features`` vector from the ``codes`` columns and return it with the ``keep`` columns."""
        inputs, indicators = {}, {}
        for column in self.spec.predictors:
            name = f"_{column}_input"
            if column not in self.levels:
                value = col(bin_column(column) if column in self.edges else column)
                inputs[name] = when(is_scorable, value).otherwise(0.0).alias(name)
            elif (n_levels := len(self.levels[column])) > 1:
                # Put the level count in the metadata so that fitting the encoder does not scan the data.
                metadata = {"ml_attr": {"type": "nominal", "num_vals": n_levels}}
                index = when(is_scorable, col(index_column(column))).otherwise(0.0)
                inputs[name] = index.alias(name, metadata=metadata)
                indicators[name] = f"_{column}_indicators"

        encoded_df = coded_df.select(*keep, *inputs.values())
        if indicators:
            encoder = OneHotEncoder(
                inputCols=list(indicators), outputCols=list(indicators.values())
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[indicators.get(name, name) for name in inputs],
            outputCol=FEATURES,
        )
        return assembler.transform(encoded_df).drop(*inputs, *indicators.values())

    def featurize(self, df: DataFrame) -> DataFrame:
        """Return only the scorable rows, with their ``features`` vector."""
        return self.encode(df).where(SCORABLE).drop(SCORABLE)

    def entries(self, featurized_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Explode feature vectors to long format: one row of ``width``, ``position`` and ``value`` per non-zero."""
        width = lit(self.width).alias("width")
        return featurized_df.select(
            *keep, width, inline(nonzero_entries(col(FEATURES)))
        )
