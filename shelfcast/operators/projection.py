"""Row filters and column projections for training, scoring and export."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from shelfcast.functions.numeric import is_finite
from shelfcast.spec import FEATURES, LABEL, PREDICTION, FeatureSpec


def select_labeled(
    df: DataFrame, spec: FeatureSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the passthrough columns, the target renamed to ``label``, and the predictors."""
    return df.select(*passthrough_cols, col(spec.target).alias(LABEL), *spec.predictors)


def select_scoring(
    df: DataFrame, spec: FeatureSpec, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate the predictor schema, then select the passthrough columns and the predictors."""
    spec.check_predictors(df)
    return df.select(*passthrough_cols, *spec.predictors)


def select_model_input(
    df: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the passthrough columns, the label if present, and the feature vector."""
    label_cols = [LABEL] if LABEL in df.columns else []
    return df.select(*passthrough_cols, *label_cols, FEATURES)


def select_prediction(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Select the passthrough columns and the prediction, dropping rows with a null prediction."""
    return df.where(col(PREDICTION).isNotNull()).select(*passthrough_cols, PREDICTION)


def usable_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Filter to rows with a finite target, finite numeric features and non-null categorical features.

    The target is added as ``label``. Every operator that fits or evaluates a model expects input
    prepared by this function.
    """
    spec.check_predictors(df)
    conditions = [is_finite(column) for column in (spec.target, *spec.numbers)]
    conditions += [isnotnull(column) for column in spec.categories]
    valid_df = df.where(reduce(operator.and_, conditions))
    return valid_df.withColumn(LABEL, col(spec.target).cast("double"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``n`` rows. The result is deterministic only if ``order_by`` is a unique key."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
