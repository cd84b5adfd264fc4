"""Prediction roll-ups, sensitivity analysis and assortment scoring for a fitted model."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    grouping_id,
    inline,
    isnotnull,
    lit,
)

from shelfcast.functions.nested import array_literal
from shelfcast.functions.statistics import alias_expressions
from shelfcast.operators.training import Model
from shelfcast.operators.vocabulary import index_column, with_indices
from shelfcast.runtime import collect_at_most, create_local_dataframe
from shelfcast.spec import PREDICTION

_PAIRS_PER_TASK = 5_000_000


def roll_up_predictions(
    scored_df: DataFrame, group_cols: Sequence[str], grains: Sequence[str]
) -> DataFrame:
    """Roll up ``n_rows``, ``n_scored`` and the summed ``prediction`` over ``group_cols``.

    ``grains`` names the roll-up levels, from the finest to the grand total, which distinguishes
    subtotals from groups with a null key. The grand total is returned even for empty input.
    """
    aggregated_df = scored_df.groupBy(*group_cols).agg(
        *alias_expressions(
            n_rows="count(*)",
            n_scored=f"count({PREDICTION})",
            prediction=f"sum({PREDICTION})",
        )
    )
    placeholder_df = create_local_dataframe(
        scored_df.sparkSession, [(0, 0)], "n_rows bigint, n_scored bigint"
    )
    rollup_df = (
        aggregated_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup(*group_cols)
        .agg(
            lit(list(grains))[bit_count(grouping_id())].alias("grain"),
            *(
                F.sum(column).alias(column)
                for column in ("n_rows", "n_scored", PREDICTION)
            ),
        )
    )
    filtered_df = rollup_df.where((col("n_rows") > 0) | (col("grain") == grains[-1]))
    return filtered_df.select("grain", *group_cols, "n_rows", "n_scored", PREDICTION)


def run_sensitivity_analysis(
    model: Model,
    df: DataFrame,
    numeric_col: str,
    percents: Sequence[int],
    group_col: str,
) -> DataFrame:
    """Return ``n_rows`` and ``mean_prediction`` per group, with ``numeric_col`` scaled to each of ``percents``."""
    scenarios_df = df.withColumn("percent", explode(lit(list(percents))))
    # Compute the factor first, so that at 100% rounding error cannot move a value across a bin edge.
    scored_df = model.score(
        scenarios_df.withColumn(numeric_col, col(numeric_col) * (col("percent") / 100))
    )
    means_df = scored_df.groupBy(group_col, "percent").agg(
        *alias_expressions(
            n_rows=f"count({PREDICTION})", mean_prediction=f"avg({PREDICTION})"
        )
    )
    return means_df.where("n_rows > 0")


def score_assortment(
    model: Model, items_df: DataFrame, outlets_df: DataFrame, outlet_key: str
) -> DataFrame:
    """Return a prediction for every item-outlet pair that can be scored.

    ``outlet_key`` must be a predictor and unique in ``outlets_df``. Only outlets in the model's
    vocabulary can be scored, so the vocabulary size bounds their count, however large the table is.
    They are collected into an array literal that each task explodes for its own items, which avoids
    a cross join and any shuffle of the pairs.
    """
    outlet_levels = model.layout.levels[outlet_key]
    predictor_cols = [
        column
        for column in outlets_df.columns
        if column in model.layout.spec.predictors
    ]
    indexed_df = with_indices(outlets_df, {outlet_key: outlet_levels})
    known_outlets_df = indexed_df.where(
        col(index_column(outlet_key)) < len(outlet_levels)
    ).select(*predictor_cols)
    collected_outlets = collect_at_most(
        known_outlets_df,
        len(outlet_levels),
        f"rows for the known values of {outlet_key}",
    )
    outlets_array = array_literal(
        collected_outlets.to_dict("records"), known_outlets_df.schema.simpleString()
    )

    default_parallelism = items_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        default_parallelism,
        math.ceil(items_df.count() * len(collected_outlets) / _PAIRS_PER_TASK),
    )
    pairs_df = items_df.repartition(n_partitions).select("*", inline(outlets_array))
    return model.score(pairs_df).where(isnotnull(PREDICTION))
