"""Equal-frequency binning of numeric columns, used to generate split candidates for trees."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from shelfcast.functions.nested import aggregate_to_rows, make_struct
from shelfcast.functions.numeric import is_finite

Edges = Mapping[str, tuple[float, ...]]
"""Maps each numeric column to the ascending upper bounds of its bins, excluding the last bin."""

# The quantile sketch has a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def bin_column(column: str) -> str:
    """Return the name of the bin index column for ``column``."""
    return f"{column}_bin"


def quantile_edges(df: DataFrame, columns: Sequence[str], num_bins: int) -> DataFrame:
    """Return ``column_name``, ``edge``, ``n_values`` and the ``threshold`` at approximate quantile ``edge / num_bins``.

    All finite values are aggregated into a mergeable sketch in a single pass, without shuffling rows.
    """
    sketches = [
        make_struct(
            column_name=lit(column),
            n_values=count_if(is_finite(column)),
            thresholds=approx_quantiles(when(is_finite(column), col(column)), num_bins),
        )
        for column in columns
    ]
    edges_df = aggregate_to_rows(df, sketches).select(
        "*", posexplode("thresholds").alias("place", "threshold")
    )
    return edges_df.selectExpr(
        "column_name", "place + 1 AS edge", "n_values", "threshold"
    )


def approx_quantiles(values: Column, num_bins: int) -> Column:
    """Build an aggregate of the approximate quantiles at multiples of ``1 / num_bins``; null if there are no values."""
    probabilities = expr(
        f"array({', '.join(f'{edge / num_bins!r}D' for edge in range(1, num_bins))})"
    )
    return percentile_approx(values.cast("double"), probabilities, _SKETCH_ACCURACY)


def distinct_edges(thresholds: Sequence[float] | None) -> tuple[float, ...]:
    """Deduplicate and sort the output of ``approx_quantiles``. A column without values gets a single edge at 0."""
    return tuple(sorted(set(thresholds or [0.0])))


def build_bucketizers(edges: Edges) -> list[Bucketizer]:
    """Build one ``Bucketizer`` per column. Bin ``i`` (1-based) has the ``i``-th edge as its inclusive upper bound.

    No finite value is assigned to bin 0, because MLlib only estimates a feature's zero count when it
    searches for split candidates, and may miss the zeros.
    """
    stages = []
    for column, upper_bounds in edges.items():
        # Bucketizer's lower bounds are inclusive, so start each bin at the next double after an edge.
        lower_bounds = {
            math.nextafter(edge, math.inf) for edge in (-math.inf, *upper_bounds)
        }
        splits = sorted({-math.inf, *lower_bounds, math.inf})
        stages.append(
            Bucketizer(
                splits=splits,
                inputCol=column,
                outputCol=bin_column(column),
                handleInvalid="keep",
            )
        )
    return stages


def with_bins(df: DataFrame, edges: Edges) -> DataFrame:
    """Add a bin index column for each column in ``edges``."""
    return PipelineModel(build_bucketizers(edges)).transform(df)
