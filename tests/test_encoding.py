"""Tests for train/holdout splits, vocabularies, binning and feature vectors."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql.functions import spark_partition_id, unwrap_udt

from shelfcast.operators.binning import with_bins
from shelfcast.operators.features import FeatureLayout
from shelfcast.operators.profiling import estimate_cardinality
from shelfcast.operators.projection import select_model_input
from shelfcast.operators.ranking import with_row_index
from shelfcast.operators.splitting import split_rows
from shelfcast.operators.vocabulary import Vocabulary
from shelfcast.plans import encoding, ingest
from shelfcast.runtime import create_local_dataframe
from shelfcast.sources.retail import HISTORY, REQUESTS, SALES, read_training_history
from shelfcast.sources.tables import read_table
from shelfcast.spec import FeatureSpec
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_rows_equal, to_pandas


@pytest.mark.parametrize(
    "roles",
    [("y", ()), ("y", ("a", "a")), ("y", ("y",)), ("y", ("a",), ("b",))],
    ids=str,
)
def test_feature_spec_rejects_invalid_column_roles(roles):
    with pytest.raises(ValueError):
        FeatureSpec(*roles)


@pytest.mark.parametrize("key", ["key", None])
def test_split_is_complete_disjoint_and_independent_of_partitioning(spark, key):
    df = spark.range(5000).selectExpr("nullif(id, 7) AS key", "id AS y", "id % 9 AS x")
    spec = FeatureSpec("y", ("x",), key=key)
    train, holdout = (
        [row.y for row in split_df.collect()] for split_df in split_rows(df, spec)
    )
    assert sorted(train + holdout) == list(range(5000))
    assert len(train) == pytest.approx(4000, abs=100)
    assert {row.y for row in split_rows(df.repartition(3), spec)[1].collect()} == set(
        holdout
    )
    assert {row.y for row in split_rows(df, spec, seed=1)[1].collect()} != set(holdout)


def test_vocabularies_and_vectors_match_known_values(spark):
    df = made_up.make_small_sales_df(spark)
    layout = FeatureLayout.fit(df, made_up.SMALL_SALES_SPEC)
    assert list(layout.levels.values()) == [
        ("tea", "rice", "soap"),
        ("O1", "O2", "O3"),
        ("north", "south"),
        ("market", "kiosk"),
    ]
    features_df = select_model_input(layout.featurize(df))
    assert features_df.columns == ["label", "features"]
    vectors = {
        label: list(features.toArray()) for label, features in features_df.collect()
    }
    assert vectors[25] == [0.01, 1, 0, 10, 1, 0, 1, 0]
    assert vectors[125] == [0.05, 0, 0, 60, 0, 0, 0, 1]


def test_feature_vectors_match_mllib_pipeline(spark, sample_dir):
    df = read_training_history(spark, sample_dir)
    categorical_cols = list(SALES.categories)
    index_cols = [f"{name}_i" for name in categorical_cols]
    vector_cols = {name: f"{name}_v" for name in categorical_cols}
    stages = [
        StringIndexer(inputCols=categorical_cols, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=list(vector_cols.values())),
        VectorAssembler(
            inputCols=[vector_cols.get(name, name) for name in SALES.predictors],
            outputCol="stock",
        ),
    ]
    comparison_df = FeatureLayout.fit(df, SALES).featurize(
        Pipeline(stages=stages).fit(df).transform(df)
    )
    assert (
        comparison_df.where(unwrap_udt("stock") == unwrap_udt("features")).count()
        == df.count()
    )


def test_single_level_category_adds_no_one_hot_feature(spark):
    df = create_local_dataframe(
        spark,
        [("only", 0.0, 2.0), ("only", 1.5, 3.0)],
        "shop string, a double, b double",
    )
    layout = FeatureLayout.fit(df, FeatureSpec("y", ("a", "shop", "b"), ("shop",)))
    assert_rows_equal(
        layout.entries(layout.featurize(df), []),
        [(2, 1, 2.0), (2, 0, 1.5), (2, 1, 3.0)],
    )
    assert_rows_equal(
        Vocabulary.fit(df, ["shop"]).one_hot(df, []), [("shop", 0, None)] * 2
    )


@pytest.mark.parametrize("max_local", [100, 0], ids=["collected", "kept in a table"])
def test_policies_for_null_and_unseen_values(spark, max_local):
    vocabulary = Vocabulary.fit(
        create_local_dataframe(spark, zip(["b", "", "b", None]), "shop string"),
        ["shop"],
        max_local,
    )
    df = create_local_dataframe(spark, zip(["b", "", "new", None]), "shop string")
    assert_rows_equal(
        vocabulary.index(df, "keep"), [("b", 0.0), ("", 1.0), ("new", 2.0), (None, 2.0)]
    )
    assert_rows_equal(vocabulary.index(df, "skip"), [("b", 0.0), ("", 1.0)])
    for invalid_filter in ("shop = 'new'", "shop IS NULL"):
        with pytest.raises(Exception, match="shop has no level"):
            vocabulary.index(df.where(invalid_filter)).collect()


def test_distributed_vocabulary_matches_local_vocabulary(spark, odd_dir):
    history_df = read_table(spark, odd_dir, HISTORY)
    requests_df = read_table(spark, odd_dir, REQUESTS).select(
        "request_id", *SALES.categories
    )
    local, distributed = (
        Vocabulary.fit(history_df, SALES.categories, max_local)
        for max_local in (1000, 3)
    )
    assert distributed.levels is None and (distributed.sizes, distributed.totals) == (
        local.sizes,
        local.totals,
    )
    assert_rows_equal(distributed.table, local.table.collect())
    assert_rows_equal(
        distributed.index(requests_df, "keep"),
        local.index(requests_df, "keep").collect(),
    )


def test_row_index_follows_sort_order_on_skewed_data(spark):
    df = spark.range(30_000, numPartitions=5).selectExpr(
        "id", "IF(id % 3 = 0, 0, hash(id)) AS value"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        indexed_df, n_rows = with_row_index(df, ["value", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        list(to_pandas(indexed_df).sort_values(["value", "id"]).place)
        == list(range(n_rows))
        and n_rows == 30_000
    )
    assert (
        max(
            row[1] for row in indexed_df.groupBy(spark_partition_id()).count().collect()
        )
        < n_rows / 4
    )


@pytest.mark.parametrize(
    ("query", "train_only"),
    [(encoding.assemble_features, False), (encoding.select_model_input, True)],
)
def test_serialized_sparse_vectors_match_design_matrix(
    spark, data_dir, query, train_only
):
    design = slow.DesignMatrix(slow.read_history(data_dir))
    if train_only:
        design = slow.DesignMatrix(design.rows[~design.held_out()])
    actual = to_pandas(query(spark, data_dir)).set_index("row_id")
    assert len(actual) == len(design.x)
    for text, x in zip(actual.features[design.rows.row_id], design.x):
        pairs = [pair.split(":") for pair in text.split()]
        assert [(int(index), float(value)) for index, value in pairs] == [
            (i, x[i]) for i in np.flatnonzero(x)
        ]


def test_bins_are_right_inclusive(spark):
    values = [-1e300, -0.0, 0.0, 1e-300, 2.5, 2.6]
    binned_df = with_bins(
        create_local_dataframe(spark, zip(values), "x double"), {"x": (0.0, 2.5)}
    )
    assert [row.x_bin for row in binned_df.collect()] == [1, 1, 1, 2, 2, 3]


def test_approx_bin_edges_are_within_rank_tolerance(spark, data_dir):
    history = slow.table(data_dir, "sales_history")
    actual = to_pandas(encoding.approx_bin_edges(spark, data_dir))
    for column in slow.NUMERIC_COLUMNS:
        values = history[column][np.isfinite(history[column])]
        edges = actual[actual.column_name == column].sort_values("edge")
        assert list(edges.edge) == list(range(1, 32)) and set(edges.n_values) == {
            len(values)
        }
        assert (
            edges.threshold.is_monotonic_increasing
            and edges.threshold.isin(values).all()
        )
        for edge in edges.itertuples():
            assert (
                np.sum(values < edge.threshold)
                <= (edge.edge / 32 + 0.001) * len(values) + 1
            )
            assert (
                np.sum(values <= edge.threshold)
                >= (edge.edge / 32 - 0.001) * len(values) - 1
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    history = slow.table(data_dir, "sales_history")
    actual = ingest.approx_distinct_counts(spark, data_dir).collect()
    assert len(actual) == 7
    for column, n_values, n_levels in actual:
        assert n_values == history[column].count()
        assert n_levels == pytest.approx(history[column].nunique(), rel=0.03)


def test_estimate_cardinality_handles_unique_null_and_empty_values(spark):
    df = spark.range(300_000).selectExpr("id", "string(NULL) AS nothing", "'' AS empty")
    actual = {
        row.column_name: row.n_levels
        for row in estimate_cardinality(df, df.columns).collect()
    }
    assert actual == {"id": pytest.approx(300_000, rel=0.03), "nothing": 0, "empty": 1}
