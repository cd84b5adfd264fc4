"""Staged predictions and early stopping for gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from shelfcast.operators.cells import (
    RegressionMetrics,
    Cells,
    cell_accuracy,
    split_cells,
)
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.tree_structure import (
    TREE_PREDICTIONS,
    sum_tree_predictions,
    with_tree_predictions,
)
from shelfcast.presets import Boosted, Tree
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import LABEL, PREDICTION, FeatureSpec


def predict_first_and_final(
    model: MLlibModel, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return the first tree's prediction (``first_prediction``) and the final prediction for each scorable row."""
    scored_df = with_tree_predictions(model, model.layout.featurize(df))
    return scored_df.select(
        *keep_cols, col(TREE_PREDICTIONS)[0].alias("first_prediction"), PREDICTION
    )


def early_stopping_curve(
    df: DataFrame,
    spec: FeatureSpec,
    is_holdout: Column,
    settings: Boosted,
    required_ratio: float = 0.999,
) -> DataFrame:
    """Compute training and holdout MSE after each boosting iteration, up to ``settings.num_trees``.

    Boosting stops after the first tree that fails to reduce the holdout error to ``required_ratio``
    times its previous value. Later trees are not trained, and their errors are null.
    """
    curve, previous_mse = [], None
    train, holdout = split_cells(df, spec, [settings], is_holdout)
    for train_metrics, holdout_metrics in _iter_staged_metrics(
        train, holdout, settings, required_ratio
    ):
        curve.append((train_metrics.mse, holdout_metrics.mse))
        if (
            previous_mse is not None
            and holdout_metrics.mse > required_ratio * previous_mse
        ):
            break
        previous_mse = holdout_metrics.mse
    curve += [(None, None)] * (settings.num_trees - len(curve))
    return create_local_dataframe(
        df.sparkSession,
        [
            (num_trees, train.count_rows(), holdout.count_rows(), *errors)
            for num_trees, errors in enumerate(curve, start=1)
        ],
        "num_trees int, n_train bigint, n_holdout bigint, train_mse double, holdout_mse double",
    )


def _iter_staged_metrics(
    train: Cells, holdout: Cells, settings: Boosted, required_ratio: float
) -> Iterator[tuple[RegressionMetrics, RegressionMetrics]]:
    """Yield training and holdout metrics after each boosting iteration, fitting additional trees lazily.

    MLlib uses the same early stopping rule, but discards the tree that triggered it. If the caller
    requests more iterations than MLlib returned (usually just that one), those trees are fitted here.
    """
    if not train.count_rows():
        return
    combined_df = train.table.withColumn("validates", lit(False)).unionByName(
        _validation_points(holdout)
    )
    stopping_params = {
        "validationIndicatorCol": "validates",
        "validationTol": 1 / required_ratio - 1,
    }
    model = (
        replace(train, table=combined_df).fit(settings, **stopping_params)
        if holdout.count_rows()
        else train.fit(settings)
    )
    scored_dfs = [
        with_tree_predictions(model, split.table) for split in (train, holdout)
    ]
    staged_predictions = [
        sum_tree_predictions(tree_index + 1)
        for tree_index in range(model.regressor.getNumTrees)
    ]
    yield from zip(*(cell_accuracy(df, staged_predictions) for df in scored_dfs))

    for _ in range(len(staged_predictions), settings.num_trees):
        negative_gradient = 2 * (col(LABEL) - col(PREDICTION))
        residuals = replace(
            train, table=scored_dfs[0].withColumn(LABEL, negative_gradient)
        )
        tree = residuals.fit(
            Tree(settings.max_depth, settings.min_leaf_rows), predictionCol="step"
        ).regressor
        updated_prediction = col(PREDICTION) + settings.step_size * col("step")
        scored_dfs = [
            tree.transform(df).withColumn(PREDICTION, updated_prediction).drop("step")
            for df in scored_dfs
        ]
        yield from zip(*(cell_accuracy(df, [col(PREDICTION)]) for df in scored_dfs))


def _validation_points(holdout: Cells) -> DataFrame:
    """Expand each cell into two points, one standard deviation above and below its mean, preserving its MSE."""
    points_df = holdout.table.selectExpr(
        "*", "true AS validates", "explode(array(-1, 1)) AS sign"
    )
    return points_df.withColumn(
        LABEL, expr(f"{LABEL} + sign * sqrt(label_scatter / cell_rows)")
    ).drop("sign")
