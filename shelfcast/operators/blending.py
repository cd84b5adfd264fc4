"""Weighted model blending, with weights learned from out-of-fold predictions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, when, zeroifnull

from shelfcast.operators.cells import CellEncoder
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.moments import compute_moments
from shelfcast.operators.splitting import assign_fold
from shelfcast.presets import Linear, Settings
from shelfcast.runtime import run_concurrently
from shelfcast.spec import LABEL, PREDICTION, FeatureSpec


@dataclass(frozen=True)
class BlendResult:
    """Base model weights, and the holdout set with ``label``, each ``<model>_prediction`` and the blended prediction."""

    weights: dict[str, float]
    holdout: DataFrame


def stack_models(
    df: DataFrame,
    spec: FeatureSpec,
    is_holdout: Column,
    base_models: Mapping[str, Settings],
    num_folds: int,
    keep_cols: Sequence[str] = (),
) -> BlendResult:
    """Learn blend weights from the base models' out-of-fold predictions, then score the holdout set.

    The holdout set is an extra fold that is never used for training. Rows are encoded once for all fits.
    """
    fold_ids = range(num_folds + 1)
    fold = when(is_holdout, num_folds).otherwise(assign_fold(spec, num_folds))
    prediction_cols = {name: f"{name}_{PREDICTION}" for name in base_models}
    linear_names = [
        name for name, settings in base_models.items() if isinstance(settings, Linear)
    ]
    tree_names = [name for name in base_models if name not in linear_names]

    # Linear models need raw feature values, so compute their predictions before encoding and pass them through.
    passthrough = {column: col(column) for column in keep_cols}
    moment_table = compute_moments(df, spec, fold=fold)
    train_moments = [
        moment_table.moments(~moment_table["fold"].isin([fold_id, num_folds]))
        for fold_id in fold_ids
    ]
    for name in linear_names:
        fold_predictions = [
            LinearModel.from_moments(moments, base_models[name]).prediction()
            for moments in train_moments
        ]
        passthrough[prediction_cols[name]] = array(*fold_predictions)[col("fold")]
    encoder = CellEncoder.fit(df, spec, ~is_holdout)
    cells = encoder.single_rows(
        moment_table.layout.index(df).withColumn("fold", fold),
        {"fold": col("fold")},
        passthrough,
    )

    train_cells = [
        cells.where(~col("fold").isin(fold_id, num_folds)) for fold_id in fold_ids
    ]
    jobs = list(product(fold_ids, tree_names))
    models = dict(
        zip(
            jobs,
            run_concurrently(
                df.sparkSession,
                lambda job: train_cells[job[0]].fit(base_models[job[1]]),
                jobs,
            ),
        )
    )

    def predict_fold(fold_id: int) -> DataFrame:
        fold_df = cells.table.where(col("fold") == fold_id)
        for name in tree_names:
            fold_df = (
                models[fold_id, name]
                .predict(fold_df)
                .withColumnRenamed(PREDICTION, prediction_cols[name])
            )
        return fold_df.select(*keep_cols, LABEL, *prediction_cols.values())

    errors = [col(column) - col(LABEL) for column in prediction_cols.values()]
    error_products = array(
        *(zeroifnull(F.sum(left * right)) for left, right in product(errors, errors))
    )
    sums = (
        reduce(DataFrame.unionByName, map(predict_fold, range(num_folds)))
        .agg(error_products)
        .first()[0]
    )
    weights = dict(
        zip(
            base_models,
            solve_blend_weights(np.reshape(sums, (len(base_models), -1))).tolist(),
        )
    )
    blended = sum(
        weight * col(prediction_cols[name]) for name, weight in weights.items()
    )
    return BlendResult(weights, predict_fold(num_folds).withColumn(PREDICTION, blended))


def solve_blend_weights(error_products: np.ndarray) -> np.ndarray:
    """Find the non-negative weights that sum to 1 and minimise ``w'Ew``.

    Searches every subset of the base models, so it assumes there are only a few.
    """
    num_models = len(error_products)
    scaled_products = error_products / (np.abs(error_products).max() or 1)
    candidates = list(np.eye(num_models))
    for subset_size in range(2, num_models + 1):
        for subset in map(list, combinations(range(num_models), subset_size)):
            # The weights sum to 1, so adding 1 to every product only shifts the objective and makes the system solvable.
            raw_weights = np.linalg.lstsq(
                scaled_products[np.ix_(subset, subset)] + 1, np.ones(subset_size)
            )[0]
            if (raw_weights > 0).all():
                candidates.append(
                    np.bincount(subset, raw_weights / raw_weights.sum(), num_models)
                )
    return min(candidates, key=lambda weights: weights @ scaled_products @ weights)
