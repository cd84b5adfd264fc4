"""Specification of a model's target and feature columns."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

LABEL = "label"
FEATURES = "features"
PREDICTION = "prediction"

MAX_BINS = 1000


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles and feature settings for a regression model.

    Attributes:
        target: The column to predict.
        predictors: The input columns, in feature vector order.
        categories: The categorical (string) predictors; all others are numeric.
        key: The column that identifies a labeled row, used for deterministic splits.
        bins: The number of quantile bins per numeric predictor in tree models.
        max_levels: The maximum total number of levels across all categorical predictors. A model is held
            in one process and sent to every task, so exceeding this limit raises ``TooLargeError``.
    """

    target: str
    predictors: tuple[str, ...]
    categories: tuple[str, ...] = ()
    key: str | None = None
    bins: int = 32
    max_levels: int = 100_000

    def __post_init__(self) -> None:
        if not self.predictors or len(set(self.predictors)) < len(self.predictors):
            raise ValueError(
                "predictors must name at least one column, each of them once"
            )
        if self.target in self.predictors:
            raise ValueError(f"the target {self.target} cannot also be a predictor")
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"bins must lie between 2 and {MAX_BINS}")
        if unknown_columns := set(self.categories) - set(self.predictors):
            raise ValueError(
                f"categories that are not predictors: {sorted(unknown_columns)}"
            )

    @property
    def numbers(self) -> tuple[str, ...]:
        """The numeric predictors, in feature order."""
        return tuple(
            column for column in self.predictors if column not in self.categories
        )

    def without(self, predictor: str) -> FeatureSpec:
        """Return a copy of the spec without the given predictor."""
        return replace(
            self,
            predictors=tuple(
                column for column in self.predictors if column != predictor
            ),
            categories=tuple(
                column for column in self.categories if column != predictor
            ),
        )

    def check_predictors(self, df: DataFrame) -> None:
        """Raise ``ValueError`` listing every predictor that is missing from ``df`` or has the wrong type."""
        column_types = {field.name.lower(): field.dataType for field in df.schema}
        errors = []
        for column in self.predictors:
            actual_type = column_types.get(column.lower())
            expected_type, type_description = (
                (StringType, "text")
                if column in self.categories
                else (NumericType, "a number")
            )
            if actual_type is None:
                errors.append(f"{column} is missing")
            elif not isinstance(actual_type, expected_type):
                errors.append(
                    f"{column} is {actual_type.simpleString()}, not {type_description}"
                )
        if errors:
            raise ValueError("the table does not fit the model: " + "; ".join(errors))
