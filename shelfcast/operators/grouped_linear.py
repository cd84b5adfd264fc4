"""One linear model per group, for any number of groups of any size.

A group's rows are never shuffled into a single task. Spark first aggregates them into sufficient
statistics, and only those are sent to the task that solves for the group's coefficients.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, sqrt, struct, to_json

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.statistics import alias_expressions, quoted, scatter
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.moments import (
    Moments,
    MomentTable,
    compute_cell_statistics,
    merge_cell_statistics,
)
from shelfcast.presets import Linear
from shelfcast.runtime import (
    checkpoint_rows,
    collect_at_most,
    create_local_dataframe,
    distribute_library,
)
from shelfcast.spec import FeatureSpec

_METRICS_SCHEMA = "n_holdout bigint, mse double, r2 double"

# Two predictors whose squared correlation exceeds this are treated as collinear.
_MAX_SQUARED_CORRELATION = 1 - 1e-9


def fit_two_predictor_ols(
    df: DataFrame, group_col: str, target_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Fit an OLS regression of ``target_col`` on two numeric predictors per group, in one aggregation.

    Returns ``n_rows``, ``intercept``, ``first_slope``, ``second_slope`` and ``r2``. The last four
    are null for a group with fewer than three rows, or with constant or collinear predictors.
    """
    valid_df = df.where(
        isnotnull(group_col)
        & is_finite(target_col)
        & is_finite(first_col)
        & is_finite(second_col)
    )
    points_df = valid_df.select(group_col, first_col, second_col, target_col).toDF(
        "segment", "a", "b", "y"
    )
    stats_df = points_df.groupBy("segment").agg(
        *alias_expressions(
            n_rows="count(*)",
            **{f"mean_{name}": f"avg({name})" for name in "aby"},
            **{f"{name}_varies": f"min({name}) < max({name})" for name in "aby"},
            **{pair: scatter(*pair) for pair in ("aa", "ab", "bb", "ya", "yb", "yy")},
        )
    )
    solvable = f"n_rows >= 3 AND a_varies AND b_varies AND ab * ab <= {_MAX_SQUARED_CORRELATION!r}D * aa * bb"
    determinant = f"IF({solvable}, aa * bb - ab * ab, NULL)"
    slopes = alias_expressions(
        first_slope=f"try_divide(ya * bb - yb * ab, {determinant})",
        second_slope=f"try_divide(yb * aa - ya * ab, {determinant})",
    )
    return stats_df.select("*", *slopes).selectExpr(
        f"segment AS {quoted(group_col)}",
        "n_rows",
        "mean_y - first_slope * mean_a - second_slope * mean_b AS intercept",
        "first_slope",
        "second_slope",
        "IF(y_varies, try_divide(first_slope * ya + second_slope * yb, yy), NULL) AS r2",
    )


def compare_global_and_group_models(
    df: DataFrame,
    spec: FeatureSpec,
    is_holdout: Column,
    group_col: str,
    settings: Linear,
) -> DataFrame:
    """Compute each group's hold-out R-squared under a global model and under a per-group model.

    Groups without training or hold-out rows are excluded.
    """
    cell_stats_df = checkpoint_rows(
        compute_cell_statistics(
            df, spec, {"segment": col(group_col), "held_out": is_holdout}
        )
    )
    table = MomentTable(cell_stats_df, spec, ["held_out"])
    global_model = LinearModel.from_moments(table.moments(~table["held_out"]), settings)

    def compare_models(pair_stats: pd.DataFrame) -> tuple:
        train = Moments.from_statistics(
            pair_stats[~pair_stats.held_out], global_model.layout
        )
        holdout = Moments.from_statistics(
            pair_stats[pair_stats.held_out], global_model.layout
        )
        return (
            train.n,
            holdout.n,
            global_model.r2(holdout),
            LinearModel.from_moments(train, settings).r2(holdout),
        )

    schema = "n_train bigint, n_holdout bigint, shared_r2 double, own_r2 double"
    comparison_df = _solve_per_segment(
        merge_cell_statistics(cell_stats_df, spec, ["segment", "held_out"]),
        compare_models,
        schema,
    )
    return comparison_df.where("n_train > 0 AND n_holdout > 0").withColumnRenamed(
        "segment", group_col
    )


def leave_one_group_out(
    df: DataFrame, spec: FeatureSpec, group_col: str, settings: Linear
) -> DataFrame:
    """Compute each group's RMSE and R-squared under a model trained on all other groups.

    ``group_col`` is excluded from the features because an unseen group would have no coefficient. Training
    moments are the overall moments minus one group's, so all fits share one pass over the data. The fits run
    in parallel tasks, or sequentially in Spark if the statistics are too large for a single task.
    """
    spec = spec.without(group_col)
    cell_stats_df = checkpoint_rows(
        compute_cell_statistics(df, spec, {"segment": col(group_col)})
    )
    table = MomentTable(cell_stats_df, spec)
    if table.is_local:
        metrics_df = _cross_validate_distributed(
            cell_stats_df, table.moments(), settings
        )
    else:
        metrics_df = _cross_validate_sequential(cell_stats_df, spec, settings)
    return metrics_df.select(
        col("segment").alias(group_col), "n_holdout", sqrt("mse").alias("rmse"), "r2"
    )


def _cross_validate_distributed(
    cell_stats_df: DataFrame, total_moments: Moments, settings: Linear
) -> DataFrame:
    def evaluate_segment(pair_stats: pd.DataFrame) -> tuple:
        holdout = Moments.from_statistics(pair_stats, total_moments.layout)
        return _fit_and_evaluate(total_moments.without(holdout), holdout, settings)

    return _solve_per_segment(
        merge_cell_statistics(cell_stats_df, total_moments.layout.spec, ["segment"]),
        evaluate_segment,
        _METRICS_SCHEMA,
    )


def _cross_validate_sequential(
    cell_stats_df: DataFrame, spec: FeatureSpec, settings: Linear
) -> DataFrame:
    segment_key = to_json(struct("segment"))
    segments_df = (
        cell_stats_df.select("segment").distinct().withColumn("name", segment_key)
    )
    results = []
    for holdout_key in collect_at_most(
        segments_df.select("name"), spec.max_levels, "groups"
    )["name"]:
        table = MomentTable(
            cell_stats_df.withColumn("held_out", segment_key == holdout_key),
            spec,
            ["held_out"],
        )
        results.append(
            (holdout_key, *_fit_and_evaluate(*table.split(table["held_out"]), settings))
        )
    return segments_df.join(
        create_local_dataframe(
            cell_stats_df.sparkSession, results, f"name string, {_METRICS_SCHEMA}"
        ),
        "name",
    )


def _fit_and_evaluate(train: Moments, holdout: Moments, settings: Linear) -> tuple:
    model = LinearModel.from_moments(train, settings)
    return holdout.n, model.mse(holdout), model.r2(holdout)


def _solve_per_segment(
    pair_stats_df: DataFrame, solve_fn: Callable[[pd.DataFrame], tuple], schema: str
) -> DataFrame:
    """Compute one row per ``segment`` from its pairwise statistics, whose size is bounded by the feature count."""
    distribute_library(pair_stats_df.sparkSession)

    def solve_segment(key, pair_stats):
        return pd.DataFrame([(*key, *solve_fn(pair_stats))])

    segment_type = pair_stats_df.schema["segment"].dataType.simpleString()
    return pair_stats_df.groupBy("segment").applyInPandas(
        solve_segment, f"segment {segment_type}, {schema}"
    )
