"""Test linear model queries against dense NumPy reference fits."""

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import diagnostics, linear_models, selection
from tests import brute_force as slow
from tests import made_up
from tests.checks import assert_rows_equal, to_pandas

PRESETS = {"ols": (0.0, 0.0), "ridge": (10.0, 0.0), "lasso": (13.0, 1.0)}
# The L1 reference fits use coordinate descent, which only approximates the minimum.
ITERATIVE_TOLERANCE = 1e-5


@pytest.fixture(scope="module")
def design(data_dir):
    return slow.DesignMatrix(slow.read_history(data_dir))


@pytest.fixture(scope="module")
def ridge(design):
    return slow.fit_linear(design.x, design.y)


@pytest.fixture(scope="module")
def holdout(design):
    """Return the holdout rows scored by a ridge model fitted on the training split."""
    test_mask = design.held_out()
    model = slow.fit_linear(design.x[~test_mask], design.y[~test_mask])
    return design.rows[test_mask].assign(
        label=design.y[test_mask], prediction=model(design.x[test_mask])
    )


def score(design, train_mask, test_mask, *penalty, features=slice(None)):
    x = design.x[:, features]
    return slow.r2(
        design.y[test_mask],
        slow.fit_linear(x[train_mask], design.y[train_mask], *penalty)(x[test_mask]),
    )


def terms(design, model):
    return [*zip(design.names, model.coefficients), ("intercept", model.intercept)]


def to_linear_predictor(design, coefficients_df):
    coefficients = coefficients_df.set_index("feature").coefficient
    assert sorted(coefficients.index) == sorted([*design.names, "intercept"])
    return slow.LinearPredictor(
        coefficients[design.names].to_numpy(), coefficients["intercept"]
    )


def assert_lasso_minimum(design, actual, reg_param):
    """Assert that the coefficients satisfy the optimality conditions and match the reported objective."""
    model = to_linear_predictor(design, actual)
    residuals = design.y - model(design.x)
    neg_gradient = residuals @ design.x / len(residuals) / design.x.std(axis=0)
    active = model.coefficients != 0
    assert residuals.mean() == pytest.approx(0, abs=1e-7)
    assert neg_gradient[active] == pytest.approx(
        reg_param * np.sign(model.coefficients[active]), abs=1e-6
    )
    assert np.all(np.abs(neg_gradient[~active]) <= reg_param + 1e-6)
    assert actual.objective.to_numpy() == pytest.approx(
        slow.lasso_objective(design.x, design.y, model, reg_param)
    )


def test_ols_returns_minimum_norm_solution(spark, data_dir, design):
    assert np.linalg.matrix_rank(design.x - design.x.mean(axis=0)) < len(design.names)
    model = slow.fit_linear(design.x, design.y, 0)
    mse = np.mean((design.y - model(design.x)) ** 2)
    expected = [(*term, len(design.y), mse) for term in terms(design, model)]
    assert_rows_equal(linear_models.ols_fit(spark, data_dir), expected)


def test_ridge_coefficients(spark, data_dir, design, ridge):
    assert_rows_equal(
        linear_models.ridge_fit(spark, data_dir),
        [(*term, len(design.y)) for term in terms(design, ridge)],
    )


def test_lasso_converges_to_sparse_solution(spark, data_dir, design):
    actual = to_pandas(linear_models.lasso_fit(spark, data_dir))
    assert_lasso_minimum(design, actual, 13)
    assert (actual.coefficient == 0).any()
    assert set(actual.n_train) == {len(design.y)}


def test_lasso_path_halves_the_penalty(spark, data_dir, design):
    max_reg_param = np.abs(
        (design.y - design.y.mean()) @ design.x / len(design.y) / design.x.std(axis=0)
    ).max()
    steps = to_pandas(linear_models.lasso_path(spark, data_dir)).groupby("step")
    assert list(steps.groups) == list(range(1, 11))
    for step, actual in steps:
        assert actual.reg_param.to_numpy() == pytest.approx(max_reg_param / 2**step)
        assert_lasso_minimum(design, actual, max_reg_param / 2**step)


def test_preset_holdout_predictions_match_reference(spark, data_dir, design):
    test_mask = design.held_out()
    models = [
        slow.fit_linear(design.x[~test_mask], design.y[~test_mask], *penalty)
        for penalty in PRESETS.values()
    ]
    actual = to_pandas(linear_models.model_score(spark, data_dir)).set_index("row_id")
    assert sorted(actual.index) == sorted(design.rows.row_id[test_mask])
    expected = np.column_stack(
        [design.y[test_mask], *(model(design.x[test_mask]) for model in models)]
    )
    np.testing.assert_allclose(
        actual.loc[design.rows.row_id[test_mask]], expected, atol=1e-3
    )


def test_per_outlet_type_ridge_compares_with_global_model(spark, data_dir, design):
    holdout_mask = design.held_out()
    expected = []
    for outlet_type in set(design.rows.outlet_type):
        type_mask = (design.rows.outlet_type == outlet_type).to_numpy()
        train_mask = type_mask & ~holdout_mask
        test_mask = type_mask & holdout_mask
        if train_mask.any() and test_mask.any():
            scores = score(design, ~holdout_mask, test_mask), score(
                design, train_mask, test_mask
            )
            expected.append((outlet_type, train_mask.sum(), test_mask.sum(), *scores))
    assert_rows_equal(linear_models.per_outlet_type_ridge(spark, data_dir), expected)


def test_wide_ridge_matches_dense_fit_with_item_indicators(
    spark, data_dir, design, tmp_path
):
    items = design.rows.item_id.dropna().unique()
    x = np.column_stack([design.x, *(design.rows.item_id == item for item in items)])
    test_mask = design.held_out()
    x_train = x[~test_mask]
    y_train = design.y[~test_mask]
    model = slow.fit_linear(x_train, y_train)
    penalty = (
        10 * np.sum((model.coefficients * x_train.std(axis=0)) ** 2) / y_train.std()
    )
    objective = np.mean((y_train - model(x_train)) ** 2) + penalty
    summary = (
        x.shape[1],
        (~test_mask).sum(),
        test_mask.sum(),
        objective,
        slow.r2(design.y[test_mask], model(x[test_mask])),
    )

    assert_rows_equal(
        linear_models.wide_ridge_fit(spark, data_dir, f"{tmp_path}/model"), [summary]
    )
    names = [*design.names, *(f"item_id={item}" for item in items), "intercept"]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/model"),
        zip(names, [*model.coefficients, model.intercept]),
        1e-7,
    )


def test_wide_models_match_dense_fits_with_item_indicators(spark, data_dir, design):
    x = np.column_stack(
        [
            design.x,
            *(
                design.rows.item_id == item
                for item in design.rows.item_id.dropna().unique()
            ),
        ]
    )
    test_mask, expected = design.held_out(), []
    x_train = x[~test_mask]
    y_train = design.y[~test_mask]
    for name, (reg_param, l1_ratio) in PRESETS.items():
        model = slow.fit_linear(x_train, y_train, reg_param, l1_ratio)
        l2_term = np.sum((model.coefficients * x_train.std(axis=0)) ** 2) / (
            2 * y_train.std()
        )
        objective = (
            slow.lasso_objective(x_train, y_train, model, reg_param * l1_ratio)
            + reg_param * (1 - l1_ratio) * l2_term
        )
        r2 = slow.r2(design.y[test_mask], model(x[test_mask]))
        expected.append(
            (name, x.shape[1], (~test_mask).sum(), test_mask.sum(), objective, r2)
        )
    assert_rows_equal(
        linear_models.wide_linear_comparison(spark, data_dir), expected, 1e-7
    )


def test_refit_includes_latest_reported_sales(spark, data_dir, design):
    columns = [slow.TARGET, *slow.PREDICTORS]
    merged = slow.DesignMatrix(
        slow.filter_valid_rows(
            pd.concat(
                [design.rows[columns], slow.read_labeled_requests(data_dir)[columns]]
            )
        )
    )
    assert set(merged.names) != set(design.names)
    expected = [
        (*term, len(merged.y))
        for term in terms(merged, slow.fit_linear(merged.x, merged.y))
    ]
    assert_rows_equal(
        linear_models.refit_with_reported_sales(spark, data_dir), expected
    )


def test_errors_by_segment(spark, data_dir, holdout):
    expected = []
    for column in slow.CATEGORICAL_COLUMNS:
        for level, group in holdout.groupby(column):
            error = group.prediction - group.label
            metrics = error.mean(), np.sqrt(np.mean(error**2)), error.abs().mean()
            expected.append(
                (
                    column,
                    level,
                    len(group),
                    *metrics,
                    slow.r2(group.label, group.prediction),
                )
            )
    assert_rows_equal(diagnostics.holdout_error_by_segment(spark, data_dir), expected)


def test_largest_residuals_break_ties_by_id(spark, data_dir, design, ridge):
    scored_df = design.rows.assign(label=design.y, prediction=ridge(design.x))
    sorted_df = scored_df.assign(
        miss=-(scored_df.label - scored_df.prediction).abs()
    ).sort_values(["miss", "row_id"])
    sorted_df["rank"] = sorted_df.groupby("outlet_identifier").cumcount() + 1
    expected = sorted_df[sorted_df["rank"] <= 10][
        ["outlet_identifier", "rank", "row_id", "label", "prediction"]
    ]
    assert_rows_equal(
        diagnostics.largest_residuals(spark, data_dir), expected.itertuples(index=False)
    )


def test_calibration_deciles_are_exact(spark, data_dir, holdout):
    sorted_df = holdout.sort_values(["prediction", "row_id"])
    deciles = sorted_df.groupby(np.arange(len(sorted_df)) * 10 // len(sorted_df) + 1)
    expected = [
        (decile, len(group), group.prediction.mean(), group.label.mean())
        for decile, group in deciles
    ]
    assert_rows_equal(diagnostics.calibration_deciles(spark, data_dir), expected)


def test_error_quantiles_are_within_rank_tolerance(spark, data_dir, holdout):
    actual = to_pandas(diagnostics.approx_error_quantiles(spark, data_dir)).set_index(
        ["outlet_type", "percentile"]
    )
    assert len(actual) == 3 * holdout.outlet_type.nunique()
    for outlet_type, group in holdout.groupby("outlet_type"):
        residuals = (group.label - group.prediction).to_numpy()
        for percentile in (5, 50, 95):
            n_rows, residual = actual.loc[outlet_type, percentile]
            assert n_rows == len(group)
            assert np.abs(residuals - residual).min() < 1e-6
            assert (
                np.sum(residuals < residual - 1e-6)
                <= (percentile / 100 + 0.005) * n_rows + 1
            )
            assert (
                np.sum(residuals <= residual + 1e-6)
                >= (percentile / 100 - 0.005) * n_rows - 1
            )


def expected_preset_scores(design, test_mask):
    return [
        (
            name,
            *penalty,
            (~test_mask).sum(),
            test_mask.sum(),
            score(design, ~test_mask, test_mask, *penalty),
        )
        for name, penalty in PRESETS.items()
    ]


def test_penalty_comparison(spark, data_dir, design):
    assert_rows_equal(
        selection.penalty_comparison(spark, data_dir),
        expected_preset_scores(design, design.held_out()),
        ITERATIVE_TOLERANCE,
    )


def test_csv_model_comparison_splits_on_raw_record_key(spark, data_dir):
    design = slow.DesignMatrix(
        slow.filter_valid_rows(
            slow.read_csv_records(data_dir, "train_csv_lines").dropna(
                subset="record_key"
            )
        )
    )
    expected = expected_preset_scores(design, design.held_out("record_key"))
    assert_rows_equal(
        selection.compare_linear_models(spark, data_dir), expected, ITERATIVE_TOLERANCE
    )


def test_penalty_grid(spark, data_dir, design):
    test_mask = design.held_out()
    expected = [
        (
            reg_param,
            l1_ratio,
            (~test_mask).sum(),
            test_mask.sum(),
            score(design, ~test_mask, test_mask, reg_param, l1_ratio),
        )
        for reg_param in (1.0, 10.0, 13.0, 100.0)
        for l1_ratio in (0.0, 0.5, 1.0)
    ]
    assert_rows_equal(
        selection.penalty_grid(spark, data_dir), expected, ITERATIVE_TOLERANCE
    )


def test_cross_validation_selects_best_penalty(spark, data_dir, design):
    folds = slow.hash_buckets(design.rows.row_id, 5)
    scores = {
        reg_param: [
            score(design, folds != fold, folds == fold, reg_param) for fold in range(5)
        ]
        for reg_param in (0.1, 1.0, 10.0, 100.0, 1000.0)
    }
    best_param = max(scores, key=lambda reg_param: np.mean(scores[reg_param]))
    expected = [
        (reg_param, np.mean(r2), min(r2), max(r2), reg_param == best_param)
        for reg_param, r2 in scores.items()
    ]
    assert_rows_equal(selection.cross_validated_ridge(spark, data_dir), expected)


def test_learning_curve(spark, data_dir, design):
    bucket = slow.hash_buckets(design.rows.row_id)
    test_mask = bucket >= 80
    expected = []
    for percent in (5, 10, 20, 40, 80):
        train_mask = bucket < percent
        expected.append(
            (
                percent,
                train_mask.sum(),
                test_mask.sum(),
                score(design, train_mask, train_mask),
                score(design, train_mask, test_mask),
            )
        )
    assert_rows_equal(selection.learning_curve(spark, data_dir), expected)


def test_ablation_refits_without_each_predictor(spark, data_dir, design):
    test_mask = design.held_out()
    feature_masks = {
        dropped: design.columns != dropped for dropped in ["none", *slow.PREDICTORS]
    }
    expected = [
        (name, mask.sum(), score(design, ~test_mask, test_mask, features=mask))
        for name, mask in feature_masks.items()
    ]
    assert_rows_equal(selection.predictor_ablation(spark, data_dir), expected)


def test_leave_one_outlet_out_validation(spark, data_dir, design):
    x = design.x[:, design.columns != "outlet_identifier"]
    y = design.y
    expected = []
    for outlet in set(design.rows.outlet_identifier):
        test_mask = (design.rows.outlet_identifier == outlet).to_numpy()
        y_pred = slow.fit_linear(x[~test_mask], y[~test_mask])(x[test_mask])
        expected.append(
            (
                outlet,
                test_mask.sum(),
                np.sqrt(np.mean((y[test_mask] - y_pred) ** 2)),
                slow.r2(y[test_mask], y_pred),
            )
        )
    assert_rows_equal(selection.unseen_outlet_validation(spark, data_dir), expected)


def expected_quarterly_scores(design):
    week = pd.to_datetime(design.rows.sales_week)
    quarter = week.dt.to_period("Q").dt.start_time
    expected = []
    for start in quarter.dropna().unique():
        train_mask = ((week < start) & (design.rows.loaded_at < start)).to_numpy()
        test_mask = (quarter == start).to_numpy()
        if train_mask.any():
            expected.append(
                (
                    start.date(),
                    train_mask.sum(),
                    test_mask.sum(),
                    score(design, train_mask, test_mask),
                )
            )
    return expected


def test_backtest_excludes_late_arriving_rows_from_training(spark, data_dir, design):
    assert_rows_equal(
        selection.quarterly_backtest(spark, data_dir), expected_quarterly_scores(design)
    )


def test_backtest_vocabulary_includes_undated_rows(spark, tmp_path):
    history = made_up.make_edge_case_tables()["sales_history"]
    undated_rows = [
        {**row, "row_id": -100 - i, "outlet_type": "rarest", "sales_week": None}
        for i, row in enumerate(history[:5])
    ]
    data_dir = made_up.write_tables(tmp_path, {"sales_history": history + undated_rows})
    assert_rows_equal(
        selection.quarterly_backtest(spark, data_dir),
        expected_quarterly_scores(slow.DesignMatrix(slow.read_history(data_dir))),
    )
