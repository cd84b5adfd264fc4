"""Split labeled rows into training and hold-out sets, or into folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_json

from shelfcast.functions.hashing import hash_bucket
from shelfcast.presets import SEED
from shelfcast.spec import FeatureSpec

TRAIN_PERCENT = 80


def assign_fold(spec: FeatureSpec, n_folds: int, seed: int = SEED) -> Column:
    """Assign a fold from 0 to ``n_folds - 1`` by hashing the row's key, or its content if the spec has no key.

    Rows with a null key go to fold 0, which belongs to the training set in a split.
    """
    hash_key = (
        col(spec.key) if spec.key else to_json(struct(spec.target, *spec.predictors))
    )
    return coalesce(hash_bucket(hash_key, n_folds, seed), lit(0))


def is_held_out(
    spec: FeatureSpec, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> Column:
    """Return a boolean column that is true for rows in the hold-out set.

    Unlike ``DataFrame.randomSplit``, this needs no sort, and the assignment is stable when the table
    is repartitioned, grows, or is partly recomputed after the loss of an executor.
    """
    return assign_fold(spec, 100, seed) >= train_percent


def split_rows(
    df: DataFrame,
    spec: FeatureSpec,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into disjoint training and hold-out sets that together contain every row."""
    held_out = is_held_out(spec, train_percent, seed)
    return df.where(~held_out), df.where(held_out)
