"""Queries for train/hold-out splitting and feature encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfcast.functions.nested import format_sparse_vector
from shelfcast.operators import profiling, projection
from shelfcast.operators.binning import quantile_edges
from shelfcast.operators.features import FeatureLayout
from shelfcast.operators.splitting import is_held_out, split_rows
from shelfcast.operators.vocabulary import Vocabulary, index_column
from shelfcast.runtime import ensure_min_partitions
from shelfcast.sources.retail import HISTORY, REQUESTS, SALES, read_training_history
from shelfcast.sources.tables import read_table
from shelfcast.spec import FEATURES, LABEL


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each history row to train or hold-out in the standard 80/20 split, based only on its id."""
    split = when(is_held_out(SALES), "holdout").otherwise("train")
    return read_table(spark, data_dir, HISTORY).select("row_id", split.alias("split"))


def string_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the levels of each categorical column by descending frequency over the full history."""
    return Vocabulary.fit(read_table(spark, data_dir, HISTORY), SALES.categories).table


def string_index_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index request categories with the history vocabulary; null and unseen values get the next unused index."""
    vocabulary = Vocabulary.fit(read_table(spark, data_dir, HISTORY), SALES.categories)
    indexed = vocabulary.index(read_table(spark, data_dir, REQUESTS), on_invalid="keep")
    return indexed.select("request_id", *map(index_column, SALES.categories))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the history's categorical columns; the least frequent level encodes as all zeros."""
    history = read_table(spark, data_dir, HISTORY)
    return Vocabulary.fit(history, SALES.categories).one_hot(history, ["row_id"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector of each valid history row, formatted as ``position:value`` pairs."""
    _, design_matrix = _build_design_matrix(read_training_history(spark, data_dir))
    return design_matrix.select(
        "row_id", format_sparse_vector(col(FEATURES)).alias(FEATURES)
    )


def select_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build estimator input from the training split only: label and feature vector, without raw columns."""
    train, _ = split_rows(read_training_history(spark, data_dir), SALES)
    _, design_matrix = _build_design_matrix(train)
    return design_matrix.withColumn(FEATURES, format_sparse_vector(col(FEATURES)))


def featurize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero design matrix entries and the label for each valid history row."""
    layout, design_matrix = _build_design_matrix(read_training_history(spark, data_dir))
    return layout.entries(design_matrix, ["row_id", LABEL])


def featurize_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero features of each scorable request, using the layout fitted on the history."""
    layout = FeatureLayout.fit(read_training_history(spark, data_dir), SALES)
    return layout.entries(
        layout.featurize(ensure_min_partitions(read_table(spark, data_dir, REQUESTS))),
        ["request_id"],
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, mean, standard deviation and correlation with sales of each feature."""
    return profiling.describe_features(read_training_history(spark, data_dir), SALES)


def category_nesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functional dependencies between categorical columns, which make unpenalised coefficients non-unique."""
    return profiling.profile_functional_dependencies(
        read_table(spark, data_dir, HISTORY), SALES.categories
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new levels, missing levels and frequency shifts in the requests relative to the history."""
    history = read_table(spark, data_dir, HISTORY)
    requests = read_table(spark, data_dir, REQUESTS)
    return profiling.compare_vocabularies(history, requests, SALES.categories)


def unscorable_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request value that a model trained on the history would reject, with the reason."""
    vocabulary = Vocabulary.fit(
        read_training_history(spark, data_dir), SALES.categories
    )
    return profiling.find_scoring_errors(
        read_table(spark, data_dir, REQUESTS), SALES, vocabulary, "request_id"
    )


def approx_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 quantile bins per numeric predictor, the candidate split points for trees."""
    return quantile_edges(
        read_table(spark, data_dir, HISTORY), SALES.numbers, SALES.bins
    )


def _build_design_matrix(df: DataFrame) -> tuple[FeatureLayout, DataFrame]:
    layout = FeatureLayout.fit(df, SALES)
    return layout, projection.select_model_input(
        layout.featurize(ensure_min_partitions(df)), ["row_id"]
    )
