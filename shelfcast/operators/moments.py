"""Sufficient statistics for linear regression, computed by Spark in a single pass.

Fitting and evaluating a linear model needs only the means and covariances of the features and
the label. For one-hot features these are grouped counts and means, so no row is ever encoded and
no vocabulary is needed up front:

1. ``compute_cell_statistics`` aggregates the rows into cells, one per combination of category
   levels. Partial aggregation runs before the shuffle, so data skew makes the shuffle smaller.
2. If there are too many cells to collect, ``merge_cell_statistics`` re-aggregates them for every
   pair of categories. That leaves one row per co-occurring level pair, regardless of input size.
3. If there are also too many pairs, they stay in Spark and matrix-vector products are distributed.

All three strategies give the same moments for any number of features. Statistics can be grouped by
slice, such as fold or quarter, so any union of slices can be fitted or evaluated without a rescan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    struct,
    to_json,
    xxhash64,
)

from shelfcast.functions.statistics import (
    between_group_scatter,
    alias_expressions,
    pooled_mean,
    quoted,
    scatter,
)
from shelfcast.operators.features import FeatureLayout
from shelfcast.operators.scatter import (
    LinearCombination,
    OuterProduct,
    SparseSymmetricMatrix,
    SymmetricMatrix,
)
from shelfcast.operators.subsets import aggregate
from shelfcast.operators.vocabulary import rank_levels, with_indices
from shelfcast.runtime import TooLargeError, cached, checkpoint_rows
from shelfcast.spec import LABEL, FeatureSpec

MAX_COLLECTED_CELLS = 300_000
MAX_COLLECTED_PAIRS = 2_000_000

_SLICE_ID = "slice_id"


def compute_cell_statistics(
    df: DataFrame,
    spec: FeatureSpec,
    slices: Mapping[str, Column] | None = None,
    subsets: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the numeric features and the label per cell and slice or ``subset``.

    Computes the count, mean, min, max and scatter. This is a plain aggregation, so it also works on
    a streaming DataFrame.
    """
    value_exprs = [f"double({quoted(column)})" for column in (*spec.numbers, LABEL)]
    agg_exprs = {"n": "count(*)"}
    for i, expr in enumerate(value_exprs):
        agg_exprs |= {
            f"mean_{i}": f"avg({expr})",
            f"low_{i}": f"min({expr})",
            f"high_{i}": f"max({expr})",
        }
    for i, j in _value_index_pairs(spec):
        agg_exprs[f"scatter_{i}_{j}"] = scatter(value_exprs[i], value_exprs[j])
    slice_cols = [column.alias(name) for name, column in (slices or {}).items()]
    level_cols = [
        col(column).alias(_level_column_name(column)) for column in spec.categories
    ]
    return aggregate(df, [*slice_cols, *level_cols], agg_exprs, subsets)


def merge_cell_statistics(
    cells_df: DataFrame, spec: FeatureSpec, slices: Sequence[str] = (), order: int = 2
) -> DataFrame:
    """Re-aggregate cells by slice and each combination of ``order`` categories, leaving the others null."""
    agg_exprs = {"n": "sum(n)"}
    for i in range(len(spec.numbers) + 1):
        agg_exprs[f"mean_{i}"] = pooled_mean("n", f"mean_{i}")
        agg_exprs |= {f"low_{i}": f"min(low_{i})", f"high_{i}": f"max(high_{i})"}
    for i, j in _value_index_pairs(spec):
        between_scatter = between_group_scatter("n", f"mean_{i}", f"mean_{j}")
        agg_exprs[f"scatter_{i}_{j}"] = f"sum(scatter_{i}_{j}) + {between_scatter}"
    group_keys = [*slices, *map(_level_column_name, spec.categories)]
    grouping_sets = [
        [*slices, *map(_level_column_name, categories)]
        for categories in _category_combinations(spec, order)
    ]
    grouped = (
        cells_df.groupingSets(grouping_sets, *group_keys)
        if len(grouping_sets) > 1
        else cells_df.groupBy(*group_keys)
    )
    return grouped.agg(*alias_expressions(**agg_exprs)).where("n > 0")


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, means and scatter matrix of the features and the label, with the label last.

    ``spread`` is the diagonal of the scatter matrix. A constant column has exactly zero scatter.
    """

    layout: FeatureLayout
    n: int
    mean: np.ndarray
    spread: np.ndarray
    scatter: SymmetricMatrix

    @classmethod
    def of_nothing(cls, layout: FeatureLayout) -> Moments:
        zeros = np.zeros(layout.width + 1)
        return cls(layout, 0, zeros, zeros, OuterProduct(zeros))

    @classmethod
    def from_statistics(
        cls,
        group_stats: pd.DataFrame,
        layout: FeatureLayout,
        cooccurrence: SparseSymmetricMatrix | None = None,
    ) -> Moments:
        """Build moments from any slices of ``compute_cell_statistics`` or ``merge_cell_statistics`` output.

        Single-category statistics also require ``cooccurrence``, the joint counts of indicator pairs.
        """
        spec, size = layout.spec, layout.width + 1
        counts = group_stats.n.to_numpy(float)
        level_indices = {
            name: pd.Index(levels).get_indexer(group_stats[_level_column_name(name)])
            for name, levels in layout.levels.items()
        }
        # Each mask selects one grouping set, whose groups cover every input row exactly once.
        grouping_masks = {
            categories: np.all(
                [counts > 0, *(level_indices[column] >= 0 for column in categories)],
                axis=0,
            )
            for categories in _category_combinations(spec, 1 if cooccurrence else 2)
        }
        disjoint_groups = group_stats[next(iter(grouping_masks.values()))]
        if not (n := int(disjoint_groups.n.sum())):
            return cls.of_nothing(layout)

        # Scatter among the numeric features and the label. The matrix is added to its transpose, so
        # diagonal blocks are halved.
        mean, spread, level_counts = np.zeros((3, size))
        value_positions = np.array(
            [layout.positions(column)[0] for column in spec.numbers] + [layout.width]
        )
        mean[value_positions], value_scatter = _combine_value_moments(
            disjoint_groups, spec
        )
        spread[value_positions] = np.diag(value_scatter)
        entries = [(value_positions[:, None], value_positions, value_scatter / 2)]

        # Each indicator's diagonal entry and its cross terms with the numeric features and the label.
        weighted = (
            counts[:, None]
            * np.c_[
                np.ones(len(group_stats)),
                _statistic_to_array(group_stats, "mean", spec) - mean[value_positions],
            ]
        )
        for column in spec.categories:
            mask = next(
                mask
                for categories, mask in grouping_masks.items()
                if column in categories
            )
            positions = np.array(layout.positions(column), int)
            sums = np.zeros((len(positions) + 1, len(value_positions) + 1))
            np.add.at(sums, level_indices[column][mask], weighted[mask])
            level_counts[positions] = sums[:-1, 0]
            entries += [
                (positions, positions, sums[:-1, 0] / 2),
                (positions[:, None], value_positions, sums[:-1, 1:]),
            ]

        # Cross terms between the indicators of two categories, from their co-occurrence counts.
        for pair in () if cooccurrence else combinations(spec.categories, 2):
            pair_mask = grouping_masks[pair] & np.all(
                [
                    level_indices[column] < len(layout.positions(column))
                    for column in pair
                ],
                axis=0,
            )
            row_idx, col_idx = (
                level_indices[column][pair_mask] + layout.positions(column).start
                for column in pair
            )
            flat_idx, inverse_idx = np.unique(
                row_idx * size + col_idx, return_inverse=True
            )
            entries.append(
                (
                    *np.divmod(flat_idx, size),
                    np.bincount(inverse_idx, counts[pair_mask]),
                )
            )

        # Centre the indicators with a separate rank-one term to keep the matrix sparse.
        terms = [
            (1.0, _build_sparse_matrix(entries, size)),
            (-1 / n, OuterProduct(level_counts)),
            *([(1.0, cooccurrence)] if cooccurrence else []),
        ]
        spread += level_counts * (1 - level_counts / n)
        return cls(
            layout,
            n,
            mean + level_counts / n,
            spread,
            LinearCombination(tuple(terms), spread > 0),
        )

    @property
    def sd(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.spread / max(self.n, 1))

    @property
    def sst(self) -> float:
        """Total sum of squares of the label."""
        return float(self.spread[-1])

    @property
    def label_scatter(self) -> np.ndarray:
        """The label's column of the scatter matrix."""
        return self.scatter @ np.append(np.zeros(self.layout.width), 1.0)

    def without(self, part: Moments) -> Moments:
        """Return the moments of the remaining rows after subtracting the subset ``part``."""
        n = self.n - part.n
        if n == 0:
            return Moments.of_nothing(self.layout)
        mean = self.mean + (self.mean - part.mean) * (part.n / n)
        delta = mean - part.mean
        delta_weight = n * part.n / self.n
        spread = self.spread - part.spread - delta_weight * delta**2
        # Use a tolerance, since the subtraction leaves rounding error in columns that are now constant.
        has_variance = spread > 1e-13 * (
            self.spread + self.n * np.abs(self.mean * delta)
        )
        terms = (
            (1.0, self.scatter),
            (-1.0, part.scatter),
            (-delta_weight, OuterProduct(delta)),
        )
        return Moments(
            self.layout,
            n,
            mean,
            np.where(has_variance, spread, 0),
            LinearCombination(terms, has_variance),
        )


class MomentTable:
    """Per-slice statistics and the feature layout derived from their level counts."""

    def __init__(
        self, cells_df: DataFrame, spec: FeatureSpec, slices: Sequence[str] = ()
    ) -> None:
        """Evaluate ``compute_cell_statistics`` output once and collect it, merging cells if there are too many."""
        self._pairs = None
        with cached(cells_df):
            collected = cells_df.limit(MAX_COLLECTED_CELLS + 1).toArrow()
            if len(collected) > MAX_COLLECTED_CELLS:
                collected = self._merge(cells_df, spec, slices)
        self._groups = collected.to_pandas()
        # Pairwise statistics count every row multiple times, which does not affect the ranking.
        levels = {
            column: rank_levels(
                self._groups.groupby(_level_column_name(column)).n.sum()
            )
            for column in spec.categories
        }
        if sum(map(len, levels.values())) > spec.max_levels:
            raise TooLargeError(f"more than {spec.max_levels:,} category levels")
        self.layout = FeatureLayout(spec, levels)

    def __getitem__(self, slice_name: str) -> pd.Series:
        """Return the values of a slice column, for building a mask to pass to ``moments``."""
        return self._groups[slice_name]

    def moments(self, mask: pd.Series | None = None) -> Moments:
        """Return the moments of all rows, or of the slices selected by ``mask``."""
        group_stats = self._groups if mask is None else self._groups[mask]
        return Moments.from_statistics(
            group_stats,
            self.layout,
            None if self._pairs is None else self._together(group_stats),
        )

    @property
    def is_local(self) -> bool:
        """Whether the moments can be used without a Spark job, and so can be sent to executors."""
        return self._pairs is None

    def split(self, held_out: pd.Series) -> tuple[Moments, Moments]:
        """Return the training and hold-out moments, where ``held_out`` selects the hold-out slices."""
        return self.moments(~held_out), self.moments(held_out)

    def _merge(
        self, cells_df: DataFrame, spec: FeatureSpec, slices: Sequence[str]
    ) -> pa.Table:
        """Collect statistics per level pair, or per single level if there are too many pairs to collect."""
        slice_keys = [_SLICE_ID, *slices]
        cells_df = cells_df.withColumn(
            _SLICE_ID, xxhash64(to_json(struct(lit(0), *slices)))
        )
        pairs_df = checkpoint_rows(merge_cell_statistics(cells_df, spec, slice_keys))
        if pairs_df.count() <= MAX_COLLECTED_PAIRS:
            return pairs_df.toArrow()
        rename_map = {_level_column_name(column): column for column in spec.categories}
        self._pairs = pairs_df.select(_SLICE_ID, "n", *rename_map).withColumnsRenamed(
            rename_map
        )
        # Called only to validate the number of levels, which bounds the rows collected per slice.
        FeatureLayout.fit(self._pairs, spec)
        return merge_cell_statistics(cells_df, spec, slice_keys, order=1).toArrow()

    def _together(self, group_stats: pd.DataFrame) -> SparseSymmetricMatrix:
        """Build the distributed indicator co-occurrence matrix for the slices in ``group_stats``."""
        layout = self.layout
        pairs_df = self._pairs.where(
            col(_SLICE_ID).isin(group_stats[_SLICE_ID].unique().tolist())
        )
        positions = array_compact(
            array(*map(layout.hot_position, layout.levels)).cast("array<bigint>")
        )
        indicator_pairs_df = (
            with_indices(pairs_df, layout.levels)
            .select(positions.alias("at"), "n")
            .where("size(at) = 2")
        )
        grouped = indicator_pairs_df.groupBy(
            col("at")[0].alias("first"), col("at")[1].alias("second")
        )
        return SparseSymmetricMatrix(
            checkpoint_rows(grouped.agg(F.sum("n").cast("double").alias("value"))),
            layout.width + 1,
        )


def compute_moments(df: DataFrame, spec: FeatureSpec, **slices: Column) -> MomentTable:
    """Compute the statistics of usable rows in a single pass, grouped by the given slice columns."""
    return MomentTable(compute_cell_statistics(df, spec, slices), spec, list(slices))


def compute_split_moments(
    df: DataFrame, spec: FeatureSpec, held_out: Column
) -> tuple[Moments, Moments]:
    """Compute the training and hold-out moments in a single pass, with a shared feature layout."""
    table = compute_moments(df, spec, held_out=held_out)
    return table.split(table["held_out"])


def _level_column_name(category: str) -> str:
    """Return a category's column name in the statistics, prefixed to avoid collisions with slice columns."""
    return f"level_of_{category}"


def _category_combinations(spec: FeatureSpec, order: int) -> list[tuple[str, ...]]:
    return list(combinations(spec.categories, min(order, len(spec.categories))))


def _value_index_pairs(spec: FeatureSpec) -> list[tuple[int, int]]:
    return list(combinations_with_replacement(range(len(spec.numbers) + 1), 2))


def _statistic_to_array(
    group_stats: pd.DataFrame, statistic: str, spec: FeatureSpec
) -> np.ndarray:
    return group_stats[
        [f"{statistic}_{i}" for i in range(len(spec.numbers) + 1)]
    ].to_numpy()


def _combine_value_moments(
    group_stats: pd.DataFrame, spec: FeatureSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Combine disjoint groups into the overall means and scatter matrix of the numeric features and the label."""
    counts = group_stats.n.to_numpy(float)
    group_means = _statistic_to_array(group_stats, "mean", spec)
    low = _statistic_to_array(group_stats, "low", spec).min(axis=0)
    high = _statistic_to_array(group_stats, "high", spec).max(axis=0)
    mean = np.clip(counts @ group_means / counts.sum(), low, high)
    matrix = (group_means - mean).T * counts @ (group_means - mean)
    for i, j in _value_index_pairs(spec):
        matrix[i, j] = matrix[j, i] = (
            matrix[i, j] + group_stats[f"scatter_{i}_{j}"].sum()
        )
    has_variance = (low < high) & (np.diag(matrix) > 0)
    return mean, matrix * np.outer(has_variance, has_variance)


def _build_sparse_matrix(
    blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]], size: int
) -> SparseSymmetricMatrix:
    """Build a sparse matrix from (row indices, column indices, values) blocks, broadcasting each block's arrays."""
    columns = zip(*(np.broadcast_arrays(*block) for block in blocks))
    flattened = [
        np.concatenate([part.ravel() for part in column]) for column in columns
    ]
    return SparseSymmetricMatrix(
        pa.table(flattened, ["first", "second", "value"]), size
    )
