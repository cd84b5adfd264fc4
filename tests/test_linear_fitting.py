"""Tests for moment statistics and the linear models fitted from them."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql.functions import lit, pmod

from shelfcast.operators import moments, penalized
from shelfcast.operators.blending import solve_blend_weights
from shelfcast.operators.evaluation import regression_metrics
from shelfcast.operators.grouped_linear import (
    fit_two_predictor_ols,
    leave_one_group_out,
)
from shelfcast.operators.linear import fit_linear
from shelfcast.operators.moments import compute_moments
from shelfcast.operators.penalized import ConvergenceError, solve_elastic_net
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.wide_linear import fit_wide
from shelfcast.presets import LASSO, OLS, RIDGE, Linear
from shelfcast.runtime import create_local_dataframe
from shelfcast.sources.retail import SALES, read_training_history
from shelfcast.spec import FeatureSpec
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_rows_equal, to_pandas


@pytest.fixture(
    params=[(10_000, 10_000), (0, 10_000), (0, 0)],
    ids=["from cells", "from pairs", "pairs in Spark"],
)
def every_way(request, monkeypatch):
    monkeypatch.setattr(moments, "MAX_COLLECTED_CELLS", request.param[0])
    monkeypatch.setattr(moments, "MAX_COLLECTED_PAIRS", request.param[1])


@pytest.mark.parametrize(
    ("preset", "slope", "intercept"),
    [(OLS, 2, 5), (RIDGE, 1.547066, 20.852705), (LASSO, 1.238798, 31.642072)],
)
def test_linear_fit_matches_known_slope_and_intercept(spark, preset, slope, intercept):
    model = fit_linear(
        made_up.make_small_sales_df(spark), FeatureSpec("sales", ("price",)), preset
    )
    assert (*model.coefficients, model.intercept) == pytest.approx(
        (slope, intercept), abs=1e-6
    )


@pytest.mark.parametrize("preset", [OLS, RIDGE, LASSO, Linear(10.0, 0.5)], ids=str)
def test_predictions_match_mllib(spark, odd_dir, preset):
    df = read_training_history(spark, odd_dir)
    model = fit_linear(df, SALES, preset)
    features_df = model.layout.featurize(
        model.score(df).withColumnRenamed("prediction", "ours")
    )
    mllib_model = preset.estimator().setTol(1e-13).setMaxIter(2000).fit(features_df)
    comparison = to_pandas(
        mllib_model.transform(features_df).select("ours", "prediction")
    )
    np.testing.assert_allclose(comparison.ours, comparison.prediction, atol=0.02)


@pytest.mark.parametrize(
    "predictors",
    [SALES.predictors, SALES.predictors[:2], SALES.categories[:2], SALES.numbers],
)
def test_moments_match_dense_matrix(spark, odd_dir, every_way, predictors):
    spec = FeatureSpec(
        SALES.target,
        predictors,
        tuple(name for name in predictors if name in SALES.categories),
    )
    moment_table = compute_moments(
        read_training_history(spark, odd_dir), spec, part=pmod("row_id", 3)
    )
    actual = moment_table.moments(moment_table["part"] != 0)
    design = slow.DesignMatrix(slow.read_history(odd_dir))
    dense = np.column_stack(
        [design.x[:, np.isin(design.columns, predictors)], design.y]
    )[design.rows.row_id % 3 != 0]
    assert actual.n == len(dense)
    np.testing.assert_allclose(actual.mean, dense.mean(axis=0))
    covariance = np.cov(dense.T, bias=True)
    vector = np.arange(dense.shape[1]) - 2.5
    np.testing.assert_allclose(
        actual.scatter.dense() / actual.n, covariance, atol=1e-10
    )
    np.testing.assert_allclose(actual.scatter @ vector / actual.n, covariance @ vector)
    np.testing.assert_allclose(actual.sd, dense.std(axis=0))


def test_fit_is_numerically_stable_with_large_offsets_and_constant_features(
    spark, every_way
):
    spec = FeatureSpec("y", ("x", "constant", "a", "b", "c"), ("a", "b", "c"))
    df = spark.range(3000, numPartitions=7).selectExpr(
        "1e9 + id % 101 AS x",
        "0.1D AS constant",
        *(
            f"string(id % {n_levels}) AS {name}"
            for name, n_levels in zip("abc", (2, 3, 5))
        ),
        "1e10 + 3 * (id % 101) AS y",
    )
    coefficients = dict(fit_linear(usable_rows(df, spec), spec, OLS).terms())
    assert coefficients["x"] == pytest.approx(3, rel=1e-6)
    assert coefficients["constant"] == 0


@pytest.mark.parametrize("preset", [OLS, RIDGE, LASSO], ids=str)
def test_iterative_solver_for_wide_designs_matches_direct_solver(
    spark, odd_dir, monkeypatch, preset
):
    df = read_training_history(spark, odd_dir)
    direct = fit_linear(df, SALES, preset)
    monkeypatch.setattr(penalized, "MAX_DIRECT_WIDTH", 3)
    iterative = fit_linear(df, SALES, preset)
    assert (iterative.layout, iterative.n_train) == (direct.layout, direct.n_train)
    assert iterative.coefficients == pytest.approx(direct.coefficients)
    assert iterative.baseline == pytest.approx(direct.baseline)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 2**32),
    st.integers(3, 30),
    st.floats(1e-3, 1.2),
    st.sampled_from([0, 1e-3, 1]),
)
def test_l1_fits_are_optimal_on_singular_designs(seed, n_rows, strength, l2):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n_rows, 6))
    x = np.column_stack([x, x[:, 0], -x[:, 1], x[:, 2] + x[:, 3]])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    gram = z.T @ z / n_rows
    target = z.T @ (x[:, :4].sum(axis=1) + rng.normal(size=n_rows)) / n_rows
    l1 = strength * np.abs(target).max()
    weights = solve_elastic_net(gram, target, l1, l2)
    neg_gradient = target - gram @ weights - l2 * weights
    active = weights != 0
    np.testing.assert_allclose(
        neg_gradient[active], l1 * np.sign(weights[active]), atol=1e-8
    )
    assert np.all(np.abs(neg_gradient[~active]) <= l1 + 1e-8)
    # The minimum-norm solution splits the weight equally among duplicate features.
    assert (weights[0], weights[1]) == pytest.approx(
        (weights[6], -weights[7]), abs=1e-7
    )


def test_unbounded_objective_raises_convergence_error():
    with pytest.raises(ConvergenceError):
        solve_elastic_net(np.ones((2, 2)), np.array([1.0, -1.0]), 0, 0)


@pytest.mark.parametrize("seed", range(5))
def test_blend_weights_minimize_squared_error(seed):
    rng = np.random.default_rng(seed)
    errors = rng.normal(size=(seed, 3)) @ rng.normal(size=(3, 3))
    weights = solve_blend_weights(errors.T @ errors)
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    random_weights = rng.dirichlet([0.3] * 3, 5000).T
    assert (
        np.sum((errors @ weights) ** 2)
        <= np.sum((errors @ random_weights) ** 2, axis=0).min() + 1e-12
    )


def test_two_predictor_ols_requires_three_rows_and_full_rank(spark):
    groups = {
        "plane": [(0, 0, 1), (1, 0, 3), (0, 1, 4), (1, 1, 6), (float("nan"), 1, 9)],
        "flat": [(0, 0, 0.1), (1, 0, 0.1), (0, 1, 0.1)],
        "two rows": [(0, 1, 1), (1, 0, 2)],
        "constant": [(0.1, 0, 1), (0.1, 1, 2), (0.1, 2, 5)],
        "collinear": [(0.1, 0.3, 1), (0.2, 0.6, 2), (0.7, 2.1, 5)],
        None: [(0, 0, 1)],
    }
    rows = [(name, *point) for name, points in groups.items() for point in points]
    fits_df = fit_two_predictor_ols(
        create_local_dataframe(spark, rows, "g string, a double, b double, y double"),
        "g",
        "y",
        "a",
        "b",
    )
    rank_deficient = [
        (name, len(groups[name]), None, None, None, None)
        for name in ("two rows", "constant", "collinear")
    ]
    assert_rows_equal(
        fits_df,
        [
            ("plane", 4, 1.0, 2.0, 3.0, 1.0),
            ("flat", 3, 0.1, 0.0, 0.0, None),
            *rank_deficient,
        ],
    )


def test_numeric_feature_varying_only_in_held_out_group_is_ignored(spark):
    rows = [
        ("a", 0.1, 1.0),
        ("a", 0.1, 2.0),
        ("b", 0.1, 6.0),
        ("c", 7.3, 3.0),
        ("c", 1234.5, 5.0),
    ]
    spec = FeatureSpec("y", ("x", "shop"), ("shop",))
    df = usable_rows(
        create_local_dataframe(spark, rows, "shop string, x double, y double"), spec
    )
    assert_rows_equal(
        leave_one_group_out(df, spec, "shop", RIDGE).where("shop = 'c'"),
        [("c", 2, 2**0.5, -1.0)],
    )
    assert_rows_equal(
        leave_one_group_out(df.where("shop = 'c'"), spec, "shop", RIDGE),
        [("c", 2, None, None)],
    )


def test_wide_ridge_reported_metrics_match_holdout_scores(spark, odd_dir):
    df = read_training_history(spark, odd_dir)
    held_out = is_held_out(SALES)
    fit = fit_wide(df, SALES, "item_id", held_out, [RIDGE])[RIDGE]
    metrics = regression_metrics(fit.model.score(df.where(held_out))).first()
    assert (metrics.n_rows, metrics.r2) == (fit.n_holdout, pytest.approx(fit.r2))


def test_r2_matches_mllib_and_is_null_when_undefined(spark):
    scored_df = create_local_dataframe(
        spark,
        [(1, 1), (2, 3), (3, 3), (4, 3), (5, None)],
        "label double, prediction double",
    )
    assert_rows_equal(regression_metrics(scored_df), [(4, 0.0, 0.5**0.5, 0.5, 0.6)])
    assert RegressionEvaluator(metricName="r2").evaluate(
        scored_df.dropna()
    ) == pytest.approx(0.6)
    assert (
        regression_metrics(scored_df.withColumn("label", lit(0.1))).first().r2 is None
    )
    assert_rows_equal(
        regression_metrics(scored_df.limit(0)), [(0, None, None, None, None)]
    )
