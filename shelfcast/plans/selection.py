"""Model comparison, hyperparameter tuning and validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs.csv_models import compare_on_csv
from shelfcast.jobs.forest_sweep import resumable_forest_sweep
from shelfcast.operators import linear_validation, tree_validation
from shelfcast.operators.blending import stack_models
from shelfcast.operators.comparison import (
    Comparison,
    Score,
    compare_models,
    leaderboard,
)
from shelfcast.operators.grouped_linear import leave_one_group_out
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.tree_samples import get_first_tree_leaf_counts
from shelfcast.presets import (
    ALL_PRESETS,
    FOREST_SIZES,
    LINEAR_PRESETS,
    RIDGE,
    SEED,
    TREE_PRESETS,
    Boosted,
    Forest,
    Linear,
    Settings,
    Tree,
)
from shelfcast.runtime import create_local_dataframe, new_work_folder
from shelfcast.sources.retail import (
    CSV_SALES,
    SALES,
    TRAINING_CSV,
    TRAINING_LINES,
    read_training_history,
)
from shelfcast.sources.tables import table_path

_SCORE_COLUMNS = "n_train bigint, n_holdout bigint, r2 double"


def compare_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train OLS, ridge and lasso on the labeled CSV files and return their holdout R-squared."""
    return _build_linear_preset_table(
        spark, _evaluate_on_csv(spark, data_dir, LINEAR_PRESETS.values())
    )


def compare_tree_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree, eight forests and a GBT model on the labeled CSV files and return their holdout R-squared."""
    scores = _evaluate_on_csv(spark, data_dir, TREE_PRESETS.values())
    rows = [
        (type(settings).__name__.lower(), settings.num_trees, *score)
        for settings, score in scores.items()
    ]
    return create_local_dataframe(
        spark, rows, f"model string, num_trees int, {_SCORE_COLUMNS}"
    )


def penalty_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout R-squared of OLS, ridge and lasso on the history."""
    return _build_linear_preset_table(
        spark, _compare_on_history(spark, data_dir, LINEAR_PRESETS.values()).scores
    )


def penalty_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout R-squared at four regularisation strengths for ridge, lasso and a 50/50 elastic net."""
    param_grid = [
        Linear(reg_param, l1_ratio)
        for reg_param in (1.0, 10.0, 13.0, 100.0)
        for l1_ratio in (0.0, 0.5, 1.0)
    ]
    scores = _compare_on_history(spark, data_dir, param_grid).scores
    rows = [
        (settings.reg_param, settings.l1_ratio, *score)
        for settings, score in scores.items()
    ]
    return create_local_dataframe(
        spark, rows, f"reg_param double, l1_ratio double, {_SCORE_COLUMNS}"
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all thirteen presets and their hyperparameters, ranked by R-squared on the same history holdout."""
    return leaderboard(
        spark, ALL_PRESETS, _compare_on_history(spark, data_dir, ALL_PRESETS.values())
    )


def custom_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three presets, a large-leaf tree and a forest with 50% subsampling, listing all hyperparameters.

    ``sample_rows`` and ``smallest_leaf`` are measured on the first tree to confirm the settings took effect.
    """
    candidates = {name: TREE_PRESETS[name] for name in ("tree", "forest_20", "boosted")}
    candidates |= {
        "custom_tree": Tree(min_leaf_rows=200),
        "custom_forest": Forest(row_share=0.5),
    }
    comparison = _compare_on_history(spark, data_dir, candidates.values())
    rows = []
    for name, settings in candidates.items():
        model, score = comparison.trials[settings]
        leaf_counts = get_first_tree_leaf_counts(model.regressor)
        params = (
            settings.min_leaf_rows,
            getattr(settings, "row_share", 1.0),
            comparison.describe(settings),
        )
        rows.append(
            (
                name,
                *params,
                score.n_train,
                sum(leaf_counts),
                min(leaf_counts, default=0),
                score.r2,
            )
        )
    schema = "model string, min_leaf_rows int, row_share double, params string, n_train bigint"
    return create_local_dataframe(
        spark, rows, f"{schema}, sample_rows bigint, smallest_leaf bigint, r2 double"
    )


def stacked_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with ridge, a random forest, a GBT model and their blend with out-of-fold weights."""
    base_models = {"ridge": RIDGE, "forest": Forest(), "boosted": Boosted()}
    blend = stack_models(
        read_training_history(spark, data_dir),
        SALES,
        is_held_out(SALES),
        base_models,
        4,
        ["row_id"],
    )
    *base_columns, blend_column = blend.holdout.columns
    weight_columns = [
        lit(weight).alias(f"{name}_weight") for name, weight in blend.weights.items()
    ]
    return blend.holdout.select(*base_columns, *weight_columns, blend_column)


def forest_size_sweep(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute holdout R-squared for eight forest sizes. Pass a previous run's ``folder`` to resume the sweep."""
    return resumable_forest_sweep(
        read_training_history(spark, data_dir),
        SALES,
        is_held_out(SALES),
        [Forest(num_trees=size) for size in FOREST_SIZES],
        folder or new_work_folder(spark, "forest-sweep"),
    )


def cross_validated_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the ridge penalty by five-fold cross-validation and return the scores of all candidates."""
    candidates = [Linear(reg_param) for reg_param in (0.1, 1.0, 10.0, 100.0, 1000.0)]
    history_df = read_training_history(spark, data_dir)
    return linear_validation.cross_validate_linear(
        history_df, SALES, candidates, folds=5
    ).drop("l1_ratio")


def cross_validated_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a grid search over forest size and depth with three-fold cross-validation."""
    param_grid = [
        Forest(num_trees, max_depth) for num_trees in (5, 20) for max_depth in (5, 8)
    ]
    return tree_validation.cross_validate_forests(
        read_training_history(spark, data_dir), SALES, param_grid, folds=3
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ridge learning curve on 5% to 80% of the history to show whether more labeled data helps."""
    history_df = read_training_history(spark, data_dir)
    return linear_validation.compute_learning_curve(
        history_df, SALES, RIDGE, (5, 10, 20, 40, 80)
    )


def split_seed_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the ranking of ridge and a decision tree is stable across five split seeds."""
    history_df = read_training_history(spark, data_dir)
    scores = tree_validation.compare_across_seeds(
        history_df, SALES, range(SEED, SEED + 5), RIDGE, Tree()
    )
    return scores.withColumnRenamed("linear_r2", "ridge_r2")


def predictor_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit ridge without each predictor in turn and return the holdout R-squared."""
    return linear_validation.ablate_predictors(
        read_training_history(spark, data_dir), SALES, is_held_out(SALES), RIDGE
    )


def unseen_outlet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy for a new outlet with leave-one-outlet-out cross-validation."""
    return leave_one_group_out(
        read_training_history(spark, data_dir), SALES, "outlet_identifier", RIDGE
    )


def quarterly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest quarterly ridge retraining on the rows available at each cutoff and return the R-squared."""
    history_df = read_training_history(spark, data_dir)
    return linear_validation.backtest(
        history_df, SALES, RIDGE, happened="sales_week", arrived="loaded_at"
    )


def _compare_on_history(
    spark: SparkSession, data_dir: str, candidates: Iterable[Settings]
) -> Comparison:
    return compare_models(
        read_training_history(spark, data_dir), SALES, is_held_out(SALES), candidates
    )


def _evaluate_on_csv(
    spark: SparkSession, data_dir: str, candidates: Iterable[Settings]
) -> dict[Settings, Score]:
    return compare_on_csv(
        spark, table_path(data_dir, TRAINING_LINES), CSV_SALES, candidates, TRAINING_CSV
    ).scores


def _build_linear_preset_table(
    spark: SparkSession, scores: Mapping[Settings, Score]
) -> DataFrame:
    rows = [
        (name, preset.reg_param, preset.l1_ratio, *scores[preset])
        for name, preset in LINEAR_PRESETS.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"model string, reg_param double, l1_ratio double, {_SCORE_COLUMNS}",
    )
