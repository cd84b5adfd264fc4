"""Linear models of weekly sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs.retraining import LabeledRequests
from shelfcast.operators.grouped_linear import (
    fit_two_predictor_ols,
    compare_global_and_group_models,
)
from shelfcast.operators.linear import LinearModel, fit_linear
from shelfcast.operators.linear_validation import compute_regularisation_path
from shelfcast.operators.moments import compute_moments, compute_split_moments
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.wide_linear import fit_wide
from shelfcast.presets import LASSO, LINEAR_PRESETS, OLS, RIDGE
from shelfcast.runtime import create_local_dataframe, new_work_folder
from shelfcast.sources.retail import (
    HISTORY,
    REPORTS,
    REQUESTS,
    SALES,
    read_training_history,
)
from shelfcast.sources.tables import read_table
from shelfcast.spec import LABEL


def ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS and return the minimum-norm coefficients with their training MSE."""
    train_moments = compute_moments(
        read_training_history(spark, data_dir), SALES
    ).moments()
    model = LinearModel.from_moments(train_moments, OLS)
    return model.coefficient_table(spark).withColumn(
        "mse", lit(model.mse(train_moments)).cast("double")
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the ridge preset and return its coefficients by feature name."""
    return fit_linear(
        read_training_history(spark, data_dir), SALES, RIDGE
    ).coefficient_table(spark)


def lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the lasso preset and return its coefficients (exactly 0 for dropped features) and objective value."""
    train_moments = compute_moments(
        read_training_history(spark, data_dir), SALES
    ).moments()
    model = LinearModel.from_moments(train_moments, LASSO)
    objective = lit(model.objective(train_moments, LASSO)).cast("double")
    return model.coefficient_table(spark).withColumn("objective", objective)


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path over ten decreasing penalties, showing the order in which features enter."""
    return compute_regularisation_path(
        read_training_history(spark, data_dir), SALES, steps=10
    )


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout set with OLS, ridge and lasso, returning one prediction column per model."""
    history_df = read_training_history(spark, data_dir)
    is_holdout = is_held_out(SALES)
    train_moments, _ = compute_split_moments(history_df, SALES, is_holdout)
    prediction_columns = [
        LinearModel.from_moments(train_moments, settings)
        .prediction()
        .alias(f"{name}_prediction")
        for name, settings in LINEAR_PRESETS.items()
    ]
    return train_moments.layout.index(history_df.where(is_holdout)).select(
        "row_id", LABEL, *prediction_columns
    )


def per_outlet_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS regression of sales on visibility and price for each outlet."""
    history_df = read_table(spark, data_dir, HISTORY)
    fits_df = fit_two_predictor_ols(
        history_df, "outlet_identifier", SALES.target, "item_visibility", "item_mrp"
    )
    return fits_df.withColumnsRenamed(
        {"first_slope": "visibility_slope", "second_slope": "mrp_slope"}
    )


def per_outlet_type_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a separate ridge model for each outlet type against the global model."""
    return compare_global_and_group_models(
        read_training_history(spark, data_dir),
        SALES,
        is_held_out(SALES),
        "outlet_type",
        RIDGE,
    )


def wide_ridge_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit ridge with one-hot encoded item IDs, write the coefficients to Parquet and return a fit summary."""
    fit = fit_wide(
        read_training_history(spark, data_dir),
        SALES,
        "item_id",
        is_held_out(SALES),
        [RIDGE],
    )[RIDGE]
    fit.model.coefficient_table().write.parquet(
        folder or new_work_folder(spark, "wide-ridge")
    )
    penalised_mse = fit.objective and 2 * fit.objective
    return create_local_dataframe(
        spark,
        [(fit.n_features, fit.n_train, fit.n_holdout, penalised_mse, fit.r2)],
        "n_features bigint, n_train bigint, n_holdout bigint, objective double, r2 double",
    )


def wide_linear_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the objective value and holdout R-squared of OLS, ridge and lasso with one-hot encoded item IDs."""
    fits = fit_wide(
        read_training_history(spark, data_dir),
        SALES,
        "item_id",
        is_held_out(SALES),
        LINEAR_PRESETS.values(),
    )
    return create_local_dataframe(
        spark,
        [
            (name, fit.n_features, fit.n_train, fit.n_holdout, fit.objective, fit.r2)
            for name, fit in zip(LINEAR_PRESETS, fits.values())
        ],
        "model string, n_features bigint, n_train bigint, n_holdout bigint, objective double, r2 double",
    )


def refit_with_reported_sales(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge reported sales into the stored labeled requests, then refit ridge on those and the history."""
    labeled_requests = LabeledRequests(
        spark, folder or new_work_folder(spark, "labeled-requests"), SALES
    )
    labeled_requests.merge(
        read_table(spark, data_dir, REQUESTS), read_table(spark, data_dir, REPORTS)
    )
    train_df = labeled_requests.training_rows(read_table(spark, data_dir, HISTORY))
    return fit_linear(train_df, SALES, RIDGE).coefficient_table(spark)
