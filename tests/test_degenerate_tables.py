"""Tests that empty, single-row and constant-label tables yield nulls or clear errors, not spurious values."""

import pytest
from pyspark.sql.functions import lit

from shelfcast.operators.boosting import early_stopping_curve
from shelfcast.plans import (
    diagnostics,
    encoding,
    linear_models,
    selection,
    streams,
    tree_models,
)
from shelfcast.presets import Boosted
from shelfcast.sources.retail import SALES, read_training_history
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_rows_equal, to_pandas

TABLES = made_up.make_edge_case_tables(150)

QUERIES_WITH_R2 = [
    diagnostics.r2_score,
    diagnostics.holdout_error_by_segment,
    linear_models.per_outlet_models,
    linear_models.per_outlet_type_ridge,
    linear_models.wide_ridge_fit,
    linear_models.wide_linear_comparison,
    selection.penalty_grid,
    selection.cross_validated_ridge,
    selection.cross_validated_forest_grid,
    selection.learning_curve,
    selection.predictor_ablation,
    selection.unseen_outlet_validation,
    selection.quarterly_backtest,
    selection.split_seed_stability,
    selection.model_leaderboard,
    selection.custom_model_comparison,
]
LINEAR_FITS = [
    linear_models.ols_fit,
    linear_models.ridge_fit,
    linear_models.lasso_fit,
    linear_models.lasso_path,
]


def write_tables_with_history(directory, history):
    return made_up.write_tables(directory, {**TABLES, "sales_history": history})


@pytest.fixture(scope="module")
def constant_dir(tmp_path_factory):
    history = [{**row, slow.TARGET: 0.1} for row in TABLES["sales_history"]]
    return write_tables_with_history(tmp_path_factory.mktemp("constant"), history)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables_with_history(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("query", [*QUERIES_WITH_R2, tree_models.tree_depth_sweep])
def test_r2_is_null_for_constant_label(spark, constant_dir, query):
    actual = to_pandas(query(spark, constant_dir))
    assert len(actual) and actual.filter(like="r2").isna().all(axis=None)
    assert not actual.filter(like="chosen").any(axis=None)


@pytest.mark.parametrize("query", QUERIES_WITH_R2)
def test_r2_is_null_for_empty_input(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert all(
        row[column] is None
        for row in result.collect()
        for column in result.columns
        if "r2" in column
    )


@pytest.mark.parametrize("query", LINEAR_FITS)
def test_constant_label_fits_intercept_only_model(spark, constant_dir, query):
    for row in query(spark, constant_dir).collect():
        assert row.coefficient == (0.1 if row.feature == "intercept" else 0)


@pytest.mark.parametrize("query", [*LINEAR_FITS, streams.stream_ridge_refit])
def test_intercept_is_null_for_empty_input(spark, empty_dir, query):
    actual = query(spark, empty_dir).select("feature", "coefficient").distinct()
    assert_rows_equal(
        actual, [("item_visibility", 0.0), ("item_mrp", 0.0), ("intercept", None)]
    )


def test_constant_label_yields_no_correlation_splits_or_feature_importance(
    spark, constant_dir
):
    assert {
        row.label_correlation
        for row in encoding.feature_summary(spark, constant_dir).collect()
    } == {None}
    n_rows = len(slow.read_history(constant_dir))
    assert_rows_equal(
        tree_models.decision_tree_fit(spark, constant_dir),
        [(1, None, None, n_rows, 0.1)],
    )
    assert {
        row.importance
        for row in tree_models.forest_feature_importance(spark, constant_dir).collect()
    } == {0}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            tree_models.tree_depth_sweep,
            [(depth, 0, 0, 0, None, None) for depth in range(1, 11)],
        ),
        (
            tree_models.boosting_early_stop,
            [(num_trees, 0, 0, None, None) for num_trees in range(1, 31)],
        ),
        (
            tree_models.forest_feature_importance,
            [(column, column, 0.0) for column in slow.NUMERIC_COLUMNS],
        ),
        (tree_models.decision_tree_fit, []),
        (tree_models.random_forest_fit, []),
        (tree_models.gbt_fit, []),
        (tree_models.scoring_forest_fit, []),
        (selection.stacked_blend, []),
    ],
)
def test_reports_handle_empty_history(spark, empty_dir, query, expected):
    result = query(spark, empty_dir)
    assert_rows_equal(
        result.where("active") if "active" in result.columns else result, expected
    )


def test_model_trained_on_single_row_predicts_its_label(spark, odd_dir, tmp_path):
    design = slow.DesignMatrix(slow.read_history(odd_dir))
    holdout_mask = design.held_out()
    selected_ids = {
        design.rows.row_id[~holdout_mask].iloc[0],
        *design.rows.row_id[holdout_mask],
    }
    data_dir = write_tables_with_history(
        tmp_path,
        [
            row
            for row in made_up.make_edge_case_tables()["sales_history"]
            if row["row_id"] in selected_ids
        ],
    )
    for query in (linear_models.model_score, tree_models.random_forest_fit):
        predictions = to_pandas(query(spark, data_dir)).drop(
            columns=["row_id", "label"]
        )
        assert len(predictions) == holdout_mask.sum()
        assert predictions.to_numpy() == pytest.approx(design.y[~holdout_mask][0])


def test_boosting_does_not_stop_early_without_holdout(spark, odd_dir):
    curve = to_pandas(
        early_stopping_curve(
            read_training_history(spark, odd_dir),
            SALES,
            lit(False),
            Boosted(num_trees=3),
        )
    )
    assert set(curve.n_holdout) == {0} and curve.holdout_mse.isna().all()
    assert curve.train_mse.notna().all() and curve.train_mse.is_monotonic_decreasing
