"""Aggregate expressions for regression metrics and for merging group statistics without rescanning rows.

The helpers take and return SQL strings, so they compose and a wide aggregation needs only a few
Spark calls instead of hundreds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def alias_expressions(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, using the keyword names as aliases."""
    return [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def r_squared_from_sums(sse: str, sst: str, min_label: str, max_label: str) -> str:
    """Return SQL for R-squared from SSE and SST, which is null unless ``min_label < max_label``.

    Constant labels are detected by min and max because rounding can leave their ``sst`` just above zero.
    """
    return f"IF({min_label} < {max_label}, 1 - try_divide({sse}, {sst}), NULL)"


def mean_squared_error(label: str, prediction: str) -> str:
    """Return a SQL aggregate for the mean squared error between two columns."""
    return f"avg(power({label} - {prediction}, 2))"


def r_squared(label: str, prediction: str) -> str:
    """Return a SQL aggregate for ``1 - SSE / SST`` about the group mean; null for empty input or constant labels."""
    return r_squared_from_sums(
        mean_squared_error(label, prediction),
        f"var_pop({label})",
        f"min({label})",
        f"max({label})",
    )


def scatter(x: str, y: str | None = None) -> str:
    """Return a SQL aggregate for the centered sum of cross products of ``x`` and ``y`` (default: ``x``)."""
    return f"regr_sxy({x}, {y or x})"


def pooled_mean(weight: str, mean: str) -> str:
    """Return a SQL aggregate for the overall mean, given each group's size and mean."""
    return f"try_divide(sum({weight} * {mean}), sum({weight}))"


def between_group_scatter(weight: str, mean_x: str, mean_y: str | None = None) -> str:
    """Return a SQL aggregate over groups for ``sum(weight * (mean_x - pooled x) * (mean_y - pooled y))``.

    Add the within-group scatter to get the total scatter. Spark has no weighted covariance, and
    ``sum(w * x * y)`` minus a product of sums suffers catastrophic cancellation when values are
    large relative to their spread. This equivalent form delegates centering to ``regr_sxy``.
    """
    mean_y = mean_y or mean_x
    return (
        f"({scatter(mean_x, f'{weight} * {mean_y}')}"
        f" - {pooled_mean(weight, mean_y)} * {scatter(mean_x, weight)})"
    )
