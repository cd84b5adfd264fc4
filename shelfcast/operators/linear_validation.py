"""Tuning and validation of linear models. Each report scans the data once, regardless of the number of fits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, trunc, when

from shelfcast.functions.nested import array_literal
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.moments import compute_moments, compute_split_moments
from shelfcast.operators.splitting import TRAIN_PERCENT, assign_fold
from shelfcast.presets import LASSO, Linear
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import FeatureSpec


def compute_regularisation_path(
    df: DataFrame, spec: FeatureSpec, steps: int
) -> DataFrame:
    """Compute the lasso path by repeatedly halving the smallest penalty that zeroes all coefficients."""
    train = compute_moments(df, spec).moments()
    nonconstant_indices = np.flatnonzero(train.sd[:-1])
    max_reg_param = float(
        np.abs(
            train.label_scatter[nonconstant_indices] / train.sd[nonconstant_indices]
        ).max(initial=0)
    ) / max(train.n, 1)
    path = []
    for step in range(1, steps + 1):
        settings = replace(LASSO, reg_param=max_reg_param / 2**step)
        model = LinearModel.from_moments(train, settings)
        objective = model.objective(train, settings)
        path += [
            (step, name, settings.reg_param, value, objective)
            for name, value in model.terms()
        ]
    schema = "step int, feature string, reg_param double, coefficient double, objective double"
    return create_local_dataframe(df.sparkSession, path, schema)


def cross_validate_linear(
    df: DataFrame, spec: FeatureSpec, candidates: Sequence[Linear], folds: int
) -> DataFrame:
    """Compute each candidate's mean, minimum and maximum R-squared over folds with non-constant labels.

    ``chosen`` marks the highest mean; ties go to the stronger penalty.
    """
    table = compute_moments(df, spec, fold=assign_fold(spec, folds))
    scores = {settings: [] for settings in candidates}
    for fold in range(folds):
        train, holdout = table.split(table["fold"] == fold)
        for settings, fold_scores in scores.items():
            if (
                r2 := LinearModel.from_moments(train, settings).r2(holdout)
            ) is not None:
                fold_scores.append(r2)
    summary = {
        settings: (fmean(fold_scores), min(fold_scores), max(fold_scores))
        for settings, fold_scores in scores.items()
        if fold_scores
    }
    best_settings = max(
        summary,
        key=lambda settings: (summary[settings][0], settings.reg_param),
        default=None,
    )
    return create_local_dataframe(
        df.sparkSession,
        [
            (
                settings.reg_param,
                settings.l1_ratio,
                *summary.get(settings, [None] * 3),
                settings == best_settings,
            )
            for settings in scores
        ],
        "reg_param double, l1_ratio double, mean_r2 double, min_r2 double, max_r2 double, chosen boolean",
    )


def compute_learning_curve(
    df: DataFrame, spec: FeatureSpec, settings: Linear, train_percents: Sequence[int]
) -> DataFrame:
    """Compute training and hold-out R-squared for nested training sets, sized as percentages of all rows."""
    if max(train_percents) > TRAIN_PERCENT:
        raise ValueError(
            f"training on more than {TRAIN_PERCENT}% of the rows would reach into the hold-out"
        )
    # A row's band is the smallest percentage whose subset includes it.
    bounds = [*train_percents, TRAIN_PERCENT, 100]
    bands = [min(bound for bound in bounds if bucket < bound) for bucket in range(100)]
    table = compute_moments(
        df, spec, band=array_literal(bands, "int")[assign_fold(spec, 100)]
    )
    holdout = table.moments(table["band"] > TRAIN_PERCENT)
    curve = []
    for percent in train_percents:
        train = table.moments(table["band"] <= percent)
        model = LinearModel.from_moments(train, settings)
        curve.append((percent, train.n, holdout.n, model.r2(train), model.r2(holdout)))
    schema = "train_percent int, n_train bigint, n_holdout bigint, train_r2 double, r2 double"
    return create_local_dataframe(df.sparkSession, curve, schema)


def ablate_predictors(
    df: DataFrame, spec: FeatureSpec, is_holdout: Column, settings: Linear
) -> DataFrame:
    """Compute hold-out R-squared for the full model (``dropped`` is ``none``) and a refit without each predictor."""
    train, holdout = compute_split_moments(df, spec, is_holdout)
    layout = train.layout
    results = [
        ("none", layout.width, LinearModel.from_moments(train, settings).r2(holdout))
    ]
    for predictor in spec.predictors:
        model = LinearModel.from_moments(train, settings, leave_out=[predictor])
        results.append(
            (
                predictor,
                layout.width - len(layout.positions(predictor)),
                model.r2(holdout),
            )
        )
    return create_local_dataframe(
        df.sparkSession, results, "dropped string, n_features int, r2 double"
    )


def backtest(
    df: DataFrame,
    spec: FeatureSpec,
    settings: Linear,
    happened: str,
    arrived: str,
    period: str = "quarter",
) -> DataFrame:
    """Compute R-squared for each calendar period using a model trained as of the period's start.

    Training uses only rows whose event date (``happened``) and arrival date (``arrived``) both precede
    the period, which prevents leakage from late-arriving data. Rows missing either date contribute
    only to the vocabularies, and periods without training rows are skipped.
    """
    event_date = col(happened).cast("date")
    arrival_date = col(arrived).cast("date")
    has_dates = isnotnull(happened) & isnotnull(arrived)
    table = compute_moments(
        df,
        spec,
        period=when(has_dates, trunc(event_date, period)),
        known_in=when(has_dates, trunc(greatest(event_date, arrival_date), period)),
    )
    results = []
    for start in sorted(table["period"].dropna().unique()):
        train = table.moments(table["known_in"] < start)
        holdout = table.moments(table["period"] == start)
        if train.n:
            results.append(
                (
                    start,
                    train.n,
                    holdout.n,
                    LinearModel.from_moments(train, settings).r2(holdout),
                )
            )
    schema = f"{period}_start date, n_train bigint, n_holdout bigint, r2 double"
    return create_local_dataframe(df.sparkSession, results, schema)
