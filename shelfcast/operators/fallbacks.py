"""Impute missing or unseen predictor values so that every row can be scored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from shelfcast.functions.numeric import is_finite
from shelfcast.operators.features import SCORABLE, FeatureLayout
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.vocabulary import index_column, with_indices
from shelfcast.runtime import checkpoint_rows
from shelfcast.spec import PREDICTION


def score_with_fallbacks(
    model: LinearModel,
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    keep: Sequence[str],
) -> DataFrame:
    """Return a ``prediction`` for every row, with counts of the predictors filled from lookups and mean-imputed.

    A predictor is invalid if it is null, non-finite or a level unseen in training. ``lookups`` maps a join
    key to a lookup table in which it is unique. An invalid predictor takes the first valid value of the same
    column in these tables (``n_filled``). If there is none, it falls back to the training mean
    (``n_averaged``). Only rows with an invalid predictor are joined.
    """
    layout = model.layout
    predictors = model.layout.spec.predictors
    indexed_df = layout.index(df)
    invalid_df = indexed_df.where(~col(SCORABLE)).select(
        *keep, *predictors, *(col(key).alias(f"_{key}") for key in lookups)
    )
    imputed_df = checkpoint_rows(
        _nullify_invalid_values(invalid_df, layout, predictors)
    ).withColumn("n_filled", lit(0))
    for key, table in lookups.items():
        fill_cols = [
            column for column in predictors if column in table.columns and column != key
        ]
        lookup_df = _nullify_invalid_values(
            table.select(col(key).alias(f"_{key}"), *fill_cols), layout, fill_cols
        )
        fallbacks = {column: col("_listed")[column] for column in fill_cols}
        n_filled = sum(
            (isnull(column) & isnotnull(value)).cast("int")
            for column, value in fallbacks.items()
        )
        updates = {
            column: coalesce(column, value) for column, value in fallbacks.items()
        }
        joined_df = join_lookup(imputed_df, lookup_df, f"_{key}", "_listed")
        imputed_df = joined_df.withColumns(
            updates | {"n_filled": col("n_filled") + n_filled}
        ).drop("_listed")

    valid_df = indexed_df.where(SCORABLE).withColumn("n_filled", lit(0))
    effects = [model.effect(column) for column in predictors]
    prediction = sum(
        map(zeroifnull, effects),
        lit(model.baseline if model.n_train else None).cast("double"),
    )
    return valid_df.unionByName(
        layout.index(imputed_df), allowMissingColumns=True
    ).select(
        *keep,
        "n_filled",
        sum(isnull(column).cast("int") for column in predictors).alias("n_averaged"),
        prediction.alias(PREDICTION),
    )


def _nullify_invalid_values(
    df: DataFrame, layout: FeatureLayout, columns: Sequence[str]
) -> DataFrame:
    """Replace non-finite values and unseen levels with null in the given predictor columns."""
    levels = {
        column: vocab for column, vocab in layout.levels.items() if column in columns
    }
    is_valid = {column: is_finite(column) for column in columns}
    is_valid |= {
        column: col(index_column(column)) < len(vocab)
        for column, vocab in levels.items()
    }
    valid_values = {column: when(is_valid[column], col(column)) for column in columns}
    cleaned_df = with_indices(df, levels).withColumns(valid_values)
    return cleaned_df.drop(*map(index_column, levels))
