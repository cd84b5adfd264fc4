"""Accuracy metrics and residual diagnostics for the ridge model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import evaluation
from shelfcast.operators.linear import fit_linear
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import fit_model
from shelfcast.presets import RIDGE
from shelfcast.sources.retail import SALES, read_training_history


def r2_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hold-out R-squared of baselines that predict mean sales per item or category."""
    df = read_training_history(spark, data_dir)
    return evaluation.group_mean_baselines(
        df, ("item_id", *SALES.categories), is_held_out(SALES)
    )


def holdout_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out bias and accuracy for each product group, outlet, location and store format."""
    return evaluation.metrics_by_level(
        _score_holdout(spark, data_dir), SALES.categories
    )


def largest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten history rows with the largest prediction errors for each outlet."""
    df = read_training_history(spark, data_dir)
    scored_df = fit_linear(df, SALES, RIDGE).score(df)
    return evaluation.worst_predictions(scored_df, "outlet_identifier", "row_id", n=10)


def calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual hold-out sales by prediction decile, from lowest to highest."""
    calibration_df = evaluation.calibration(
        _score_holdout(spark, data_dir), "row_id", bands=10
    )
    return calibration_df.withColumnRenamed("band", "decile")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the hold-out residuals for each store format."""
    return evaluation.residual_quantiles(
        _score_holdout(spark, data_dir), "outlet_type", (5, 50, 95)
    )


def _score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_training_history(spark, data_dir)
    held_out = is_held_out(SALES)
    return fit_model(df, SALES, RIDGE, held_out).score(df.where(held_out))
