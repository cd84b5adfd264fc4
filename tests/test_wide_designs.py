"""Test that linear models run and remain exact on synthetic data with thousands of features."""

import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from shelfcast.operators import moments
from shelfcast.operators.grouped_linear import leave_one_group_out
from shelfcast.operators.linear import fit_linear
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.training import fit_model
from shelfcast.operators.wide_linear import fit_wide
from shelfcast.plans import diagnostics, encoding, linear_models, selection, streams
from shelfcast.presets import LASSO, OLS, RIDGE, Tree
from shelfcast.runtime import TooLargeError
from shelfcast.sources.retail import SALES, read_training_history
from shelfcast.spec import FeatureSpec
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_rows_equal, to_pandas

N_OUTLETS = 5000


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Split each outlet into many IDs with the same location and outlet type, keeping the design matrix singular."""
    history = made_up.make_edge_case_tables(15_000)["sales_history"]
    rng = random.Random(3)
    for row in history:
        row["outlet_identifier"] = (
            row["outlet_identifier"]
            and f"{row['outlet_identifier']} {rng.randrange(1100)}"
        )
    return made_up.write_tables(
        tmp_path_factory.mktemp("wide"), {"sales_history": history}
    )


@pytest.mark.parametrize("settings", [OLS, RIDGE, LASSO], ids=str)
def test_fits_satisfy_optimality_conditions(spark, wide_dir, settings):
    df = read_training_history(spark, wide_dir)
    model = fit_linear(df, SALES, settings)
    scored_df = to_pandas(model.score(df))
    residual = scored_df.label - scored_df.prediction
    neg_gradient = {
        column: (scored_df[column] * residual).mean() for column in slow.NUMERIC_COLUMNS
    }
    std = {column: scored_df[column].std(ddof=0) for column in slow.NUMERIC_COLUMNS}
    for column in slow.CATEGORICAL_COLUMNS:
        by_level = residual.groupby(f"{column}=" + scored_df[column])
        frequencies = by_level.size() / len(scored_df)
        neg_gradient |= dict(by_level.sum() / len(scored_df))
        std |= dict(np.sqrt(frequencies * (1 - frequencies)))
    neg_gradient, std = (
        pd.Series(values)[model.layout.names].to_numpy()
        for values in (neg_gradient, std)
    )

    l1, l2 = settings.penalties(scored_df.label.std(ddof=0))
    weights = model.coefficients * std
    neg_smooth_gradient = neg_gradient / std - l2 * weights
    active = weights != 0
    assert (
        len(model.layout.levels["outlet_identifier"]) > N_OUTLETS
        and abs(residual.mean()) < 1e-6
    )
    np.testing.assert_allclose(
        neg_smooth_gradient[active], l1 * np.sign(weights[active]), atol=1e-6
    )
    assert np.all(np.abs(neg_smooth_gradient[~active]) <= l1 + 1e-6)


@pytest.mark.parametrize(
    "query",
    [
        encoding.feature_summary,
        linear_models.lasso_path,
        linear_models.model_score,
        linear_models.per_outlet_type_ridge,
        linear_models.wide_linear_comparison,
        diagnostics.calibration_deciles,
        selection.penalty_grid,
        selection.cross_validated_ridge,
        selection.learning_curve,
        selection.predictor_ablation,
        selection.quarterly_backtest,
        streams.stream_ridge_refit,
    ],
)
def test_queries_run_on_wide_design_matrix(spark, wide_dir, query):
    actual = to_pandas(query(spark, wide_dir))
    assert len(actual) and actual.notna().all(axis=None)


def test_leave_one_group_out_matches_when_level_pairs_are_not_collected(
    spark, monkeypatch
):
    spec = FeatureSpec("y", ("x", "kind", "place", "shop"), ("kind", "place", "shop"))
    df = spark.range(0, 300, numPartitions=1).selectExpr(
        "id % 7 AS x",
        "string(id % 4) AS kind",
        "string(id % 5) AS place",
        "string(id % 3) AS shop",
        "50 * x + 30 * (id % 4) + pmod(hash(id), 40) AS y",
    )
    expected = leave_one_group_out(usable_rows(df, spec), spec, "shop", RIDGE).collect()
    monkeypatch.setattr(moments, "MAX_COLLECTED_CELLS", 0)
    monkeypatch.setattr(moments, "MAX_COLLECTED_PAIRS", 0)
    assert [row.n_holdout for row in expected] == [100] * 3
    assert_rows_equal(
        leave_one_group_out(usable_rows(df, spec), spec, "shop", RIDGE), expected
    )


@pytest.mark.parametrize("settings", [RIDGE, Tree()], ids=str)
def test_fit_enforces_configured_max_levels(spark, odd_dir, settings):
    with pytest.raises(TooLargeError, match="more than 10 category levels"):
        fit_model(
            read_training_history(spark, odd_dir),
            replace(SALES, max_levels=10),
            settings,
        )


@pytest.mark.parametrize("settings", [OLS, LASSO], ids=str)
def test_collinear_item_and_level_get_equal_coefficients(spark, settings):
    spec = FeatureSpec("y", ("x", "kind"), ("kind",))
    df = spark.range(300).selectExpr(
        "id % 10 AS item",
        "CASE WHEN item = 0 THEN 'own' WHEN id < 5 THEN 'rarest' ELSE 'usual' END AS kind",
        "id % 7 AS x",
        "50 * x + IF(item = 0, 900, 30 * item) + pmod(hash(id), 40) AS y",
    )
    fit = fit_wide(usable_rows(df, spec), spec, "item", lit(False), [settings])[
        settings
    ]
    coefficients = dict(fit.model.coefficient_table().collect())
    assert (
        coefficients["item=0"] == pytest.approx(coefficients["kind=own"], rel=1e-5)
        and coefficients["item=0"] > 100
    )
