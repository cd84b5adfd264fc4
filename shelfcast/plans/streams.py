"""Streaming jobs that run until all available input has been processed.

Given a previous run's ``folder``, each job resumes and processes only new files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.csv_models import load_labeled
from shelfcast.operators.training import Model, fit_model
from shelfcast.presets import RIDGE, SCORING_FOREST
from shelfcast.runtime import new_work_folder
from shelfcast.sources.csv_input import open_csv
from shelfcast.sources.retail import (
    CSV_SALES,
    HISTORY,
    REPORTS,
    REQUESTS,
    SALES,
    SCORING_CSV,
    SCORING_LINES,
    TRAINING_CSV,
    TRAINING_LINES,
    read_training_history,
)
from shelfcast.sources.tables import read_table, stream_table, table_path
from shelfcast.streaming.monitoring import UnseenLevelCounts, WeeklyAccuracy
from shelfcast.streaming.refit import LinearRefit
from shelfcast.streaming.scoring import (
    CsvFileScoring,
    LatestPredictions,
    RequestScoring,
)


def stream_csv_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each incoming unlabeled CSV file exactly once with the five-tree forest."""
    job = CsvFileScoring(spark, folder or new_work_folder(spark, "csv-scoring"))

    def train_model() -> Model:
        training_path = table_path(data_dir, TRAINING_LINES)
        table = load_labeled(
            spark, training_path, CSV_SALES, f"{job.folder}/training", TRAINING_CSV
        )
        return fit_model(table.training_rows(), CSV_SALES, SCORING_FOREST)

    job.start(
        open_csv(spark, table_path(data_dir, SCORING_LINES)), SCORING_CSV, train_model
    ).awaitTermination()
    return job.predictions()


def stream_score_requests(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each queued request once with the ridge model, deduplicating redelivered requests."""
    job = RequestScoring(spark, folder or new_work_folder(spark, "request-scoring"))
    job.start(
        stream_table(spark, data_dir, REQUESTS), partial(_fit_ridge, spark, data_dir)
    ).awaitTermination()
    return job.answers()


def stream_latest_prediction(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the ridge prediction for the latest request per item and outlet."""
    job = LatestPredictions(
        spark, folder or new_work_folder(spark, "latest-predictions")
    )
    job.start(
        stream_table(spark, data_dir, REQUESTS), partial(_fit_ridge, spark, data_dir)
    ).awaitTermination()
    return job.predictions()


def stream_unseen_levels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count requests per day with categorical levels not seen in the history, as a signal to retrain."""
    job = UnseenLevelCounts(spark, folder or new_work_folder(spark, "unseen-levels"))
    requests_stream = stream_table(spark, data_dir, REQUESTS)
    history_df = read_table(spark, data_dir, HISTORY)
    job.start(requests_stream, history_df, SALES.categories).awaitTermination()
    return job.counts()


def stream_ridge_refit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Stream the history, refit ridge after each micro-batch and return the final coefficients."""
    job = LinearRefit(spark, folder or new_work_folder(spark, "ridge-refit"))
    job.start(stream_table(spark, data_dir, HISTORY), SALES, RIDGE).awaitTermination()
    return job.latest_model().coefficient_table(spark)


def stream_live_r2(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track the deployed ridge model's weekly accuracy against late-arriving and restated sales reports."""
    job = WeeklyAccuracy(spark, folder or new_work_folder(spark, "weekly-accuracy"))
    requests_stream = stream_table(spark, data_dir, REQUESTS)
    reports_stream = stream_table(spark, data_dir, REPORTS)
    job.start(
        requests_stream, reports_stream, partial(_fit_ridge, spark, data_dir)
    ).awaitTermination()
    return job.scores()


def _fit_ridge(spark: SparkSession, data_dir: str) -> Model:
    return fit_model(read_training_history(spark, data_dir), SALES, RIDGE)
