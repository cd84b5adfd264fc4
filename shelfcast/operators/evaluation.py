"""Regression metrics and error analysis for scored rows, which have a ``label`` and a ``prediction``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    when,
)

from shelfcast.functions.statistics import (
    between_group_scatter,
    mean_squared_error,
    alias_expressions,
    pooled_mean,
    r_squared,
    scatter,
)
from shelfcast.operators.ranking import with_row_index
from shelfcast.operators.vocabulary import stack_levels
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import LABEL, PREDICTION

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def regression_metrics(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``bias``, ``rmse``, ``mae`` and ``r2``, overall or per group, in one aggregation.

    Rows with a missing label or prediction are excluded. ``r2`` is relative to the mean label of the
    evaluated rows, and is null if there are none or their labels are constant.
    """
    return (
        scored_df.dropna(subset=[LABEL, PREDICTION])
        .groupBy(*group_cols)
        .agg(
            *alias_expressions(
                n_rows="count(*)",
                bias=f"avg({PREDICTION} - {LABEL})",
                rmse=f"sqrt({mean_squared_error(LABEL, PREDICTION)})",
                mae=f"avg(abs({PREDICTION} - {LABEL}))",
                r2=r_squared(LABEL, PREDICTION),
            )
        )
    )


def metrics_by_level(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``regression_metrics`` for every level of each categorical column."""
    return regression_metrics(
        stack_levels(scored_df, columns, [LABEL, PREDICTION]), ["column_name", "level"]
    )


def worst_predictions(
    scored_df: DataFrame, group_col: str, key: str, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group by absolute error, breaking ties by ascending ``key``.

    Spark keeps only each task's top ``n`` per group before the shuffle, so even a heavily
    skewed group does not overload a single task.
    """
    window = Window.partitionBy(group_col).orderBy(
        F.abs(col(LABEL) - col(PREDICTION)).desc(), key
    )
    ranked_df = scored_df.select(
        group_col, row_number().over(window).alias("rank"), key, LABEL, PREDICTION
    )
    return ranked_df.where(col("rank") <= n)


def calibration(scored_df: DataFrame, key: str, bands: int = 10) -> DataFrame:
    """Compute the mean prediction and mean label in equal-frequency bands of ascending prediction, numbered from 1.

    The bands are exact: ``key`` breaks ties between equal predictions.
    """
    indexed_df, n_rows = with_row_index(
        scored_df.select(key, LABEL, PREDICTION), [PREDICTION, key]
    )
    band = expr(f"int(place * {bands} DIV {max(n_rows, 1)}) + 1 AS band")
    # Clamp to the band's range so that the means stay monotonic despite rounding error.
    mean_prediction = (
        f"least(greatest(avg({PREDICTION}), min({PREDICTION})), max({PREDICTION}))"
    )
    return indexed_df.groupBy(band).agg(
        *alias_expressions(
            n_rows="count(*)",
            mean_prediction=mean_prediction,
            mean_label=f"avg({LABEL})",
        )
    )


def residual_quantiles(
    scored_df: DataFrame, group_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the residual (label minus prediction) per group, using mergeable sketches."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_df = scored_df.groupBy(group_col).agg(
        count("*").alias("n_rows"),
        percentile_approx(
            col(LABEL) - col(PREDICTION), fractions, _SKETCH_ACCURACY
        ).alias("residuals"),
    )
    long_df = quantiles_df.select(
        group_col, "n_rows", posexplode("residuals").alias("place", "residual")
    )
    return long_df.select(
        group_col,
        lit(list(percentiles))[col("place")].alias("percentile"),
        "n_rows",
        "residual",
    )


def group_mean_baselines(
    df: DataFrame, columns: Sequence[str], held_out: Column
) -> DataFrame:
    """Compute holdout metrics for one baseline per column, which predicts the mean training label of a row's value.

    Null or unseen values fall back to the global training mean. Training and holdout statistics for
    each value come from the same aggregation, so no join or broadcast is needed,
    regardless of the column's cardinality.
    """
    split_df = df.select(
        when(~held_out, col(LABEL)).alias("trains"),
        when(held_out, col(LABEL)).alias("tests"),
        *(col(column).cast("string") for column in columns),
    )
    value_stats_df = (
        split_df.unpivot(["trains", "tests"], list(columns), "baseline", "value")
        .groupBy("baseline", "value")
        .agg(
            *alias_expressions(
                n_train="count(trains)",
                train_mean="avg(trains)",
                n="count(tests)",
                mean="avg(tests)",
                spread=scatter("tests"),
                low="min(tests)",
                high="max(tests)",
            )
        )
        .withColumn("n_new", expr("IF(value IS NULL OR n_train = 0, n, 0)"))
    )
    # SSE is the within-group scatter, plus the squared error of each seen value's mean, plus that of unseen values.
    unseen_mean_error = (
        f"{pooled_mean('n_new', 'mean')} - {pooled_mean('n_train', 'train_mean')}"
    )
    sse_terms = [
        "sum(spread)",
        "sum((n - n_new) * power(mean - train_mean, 2))",
        f"{between_group_scatter('n_new', 'mean')} + sum(n_new) * power({unseen_mean_error}, 2)",
    ]
    sse = " + ".join(f"zeroifnull({term})" for term in sse_terms)
    baselines_df = create_local_dataframe(
        df.sparkSession, zip(columns), "baseline string"
    )
    totals_df = (
        value_stats_df.unionByName(baselines_df, allowMissingColumns=True)
        .groupBy("baseline")
        .agg(
            *alias_expressions(
                n_holdout="zeroifnull(sum(n))",
                sse=f"IF(sum(n) > 0 AND sum(n_train) = 0, NULL, {sse})",
                sst=f"IF(min(low) < max(high), sum(spread) + {between_group_scatter('n', 'mean')}, 0)",
            )
        )
    )
    return totals_df.withColumn("r2", expr("1 - try_divide(sse, sst)"))
