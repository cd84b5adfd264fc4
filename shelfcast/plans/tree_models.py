"""Decision tree, random forest and gradient-boosted tree (GBT) models of weekly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import boosting, trees
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import fit_model
from shelfcast.presets import SCORING_FOREST, Boosted, Forest, Tree
from shelfcast.runtime import ensure_min_partitions
from shelfcast.sources.retail import SALES, read_training_history
from shelfcast.spec import LABEL


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree of depth 5 and return its nodes with their row counts and mean sales."""
    return trees.fit_tree_table(read_training_history(spark, data_dir), SALES, Tree())


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 20-tree forest and return each holdout row's prediction with the range of per-tree predictions."""
    history_df = read_training_history(spark, data_dir)
    is_holdout = is_held_out(SALES)
    forest = fit_model(history_df, SALES, Forest(), is_holdout)
    return trees.predict_with_tree_range(
        forest, ensure_min_partitions(history_df.where(is_holdout)), ["row_id", LABEL]
    )


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-tree GBT model and return each training row's prediction after the first and last iterations."""
    history_df = read_training_history(spark, data_dir)
    return boosting.predict_first_and_final(
        fit_model(history_df, SALES, Boosted()),
        ensure_min_partitions(history_df),
        ["row_id", LABEL],
    )


def scoring_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encodings and the five-tree forest as one model on the full history and return its nodes."""
    return trees.build_node_table(
        spark, fit_model(read_training_history(spark, data_dir), SALES, SCORING_FOREST)
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature importances of a 200-tree random forest."""
    forest = fit_model(
        read_training_history(spark, data_dir), SALES, Forest(num_trees=200)
    )
    return trees.compute_feature_importance(spark, forest)


def tree_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a tree's training and holdout R-squared at depths 1 to 10 to show where it starts to overfit."""
    return trees.sweep_tree_depths(
        read_training_history(spark, data_dir), SALES, is_held_out(SALES), range(1, 11)
    )


def boosting_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error per boosting iteration, until the holdout error stops improving or 30 trees are fitted."""
    history_df = read_training_history(spark, data_dir)
    return boosting.early_stopping_curve(
        history_df, SALES, is_held_out(SALES), Boosted(num_trees=30)
    )
