"""Ingestion, validation and export of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators import profiling, projection
from shelfcast.runtime import new_work_folder
from shelfcast.sources.csv_input import infer_types, open_csv, scan_csv
from shelfcast.sources.csv_load import LabeledCsvTable
from shelfcast.sources.csv_output import read_csv_export, write_csv
from shelfcast.sources.retail import (
    CSV_SALES,
    HISTORY,
    REQUESTS,
    SALES,
    SCORING_LINES,
    TRAINING_LINES,
    TYPED_TRAINING_CSV,
)
from shelfcast.sources.tables import read_table, table_path


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all labeled CSV records with the declared schema, flagging malformed lines."""
    return scan_csv(
        open_csv(spark, table_path(data_dir, TRAINING_LINES)), TYPED_TRAINING_CSV
    )


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types separately for the training and scoring files.

    If the schemas differ, a model trained on the inferred types cannot score the scoring files.
    """
    train_types_df, score_types_df = (
        infer_types(open_csv(spark, table_path(data_dir, table))).select(
            lit(source).alias("source"), "*"
        )
        for source, table in (("train", TRAINING_LINES), ("score", SCORING_LINES))
    )
    return train_types_df.unionByName(score_types_df)


def csv_validated_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load new labeled CSV files into a typed table, quarantine invalid records and return per-file counts."""
    table = LabeledCsvTable(
        spark, folder or new_work_folder(spark, "load"), TYPED_TRAINING_CSV, CSV_SALES
    )
    table.load(open_csv(spark, table_path(data_dir, TRAINING_LINES)))
    return table.ledger().drop("file_path")


def csv_sink(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the requests to a new directory of headerless CSV files and read them back."""
    folder = folder or new_work_folder(spark, "requests")
    requests_df = read_table(spark, data_dir, REQUESTS).select(
        "request_id", "shelf_note", *SALES.predictors
    )
    write_csv(requests_df, folder)
    return read_csv_export(spark, folder, requests_df.schema)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type, null count and non-finite count of each history and request column."""
    history_profile_df, requests_profile_df = (
        profiling.profile_columns(read_table(spark, data_dir, table)).select(
            lit(table).alias("table_name"), "*"
        )
        for table in (HISTORY, REQUESTS)
    )
    return history_profile_df.unionByName(requests_profile_df)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate categorical column, which determines its encoded width."""
    candidate_columns = ("item_id", "shelf_facings", "shelf_note", *SALES.categories)
    return profiling.estimate_cardinality(
        read_table(spark, data_dir, HISTORY), candidate_columns
    )


def select_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, sales as ``label`` and the six predictors from the history."""
    return projection.select_labeled(
        read_table(spark, data_dir, HISTORY), SALES, ["row_id"]
    )


def select_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key and the six predictors from the requests."""
    return projection.select_scoring(
        read_table(spark, data_dir, REQUESTS), SALES, ["request_id"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and predictors of the first 20 history rows by ID, including invalid rows."""
    return projection.preview(select_labeled(spark, data_dir), order_by=["row_id"])
