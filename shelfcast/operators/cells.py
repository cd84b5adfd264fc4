"""Encoded training data for tree models, as individual rows or aggregated into weighted cells.

A tree cannot distinguish rows with the same levels and bins, and its squared-error splits
depend only on their count and mean label. For decision trees and boosting, each such group is therefore
aggregated into one cell, and MLlib trains on the cells with their row counts as weights. It produces the
same trees as on the rows, but its many passes scan a table whose size is bounded by the number of bins and
levels. Each cell stores its label scatter (sum of squared deviations), so errors computed on cells are exact too.

A model that samples or counts rows, such as a random forest, gets one cell per row. Models
trained alongside it, and all holdout evaluations, share the aggregated form of those rows. The
representation depends only on the model, never on the size of the table.
"""

from __future__ import annotations

import math
import threading
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property
from statistics import median_low

import pandas as pd
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    when,
    xxhash64,
)

from shelfcast.functions.nested import array_literal
from shelfcast.functions.statistics import (
    between_group_scatter,
    r_squared_from_sums,
    alias_expressions,
    quoted,
    scatter,
)
from shelfcast.operators.binning import (
    bin_column,
    distinct_edges,
    approx_quantiles,
    with_bins,
)
from shelfcast.operators.bootstrap import ROW_HASH, pack_rows
from shelfcast.operators.cell_keys import build_key_fields, pack_key_words
from shelfcast.operators.features import SCORABLE, FeatureLayout
from shelfcast.operators.forest_model import to_mllib_forest
from shelfcast.operators.forests import TreeNode, grow_forests
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.subsets import aggregate
from shelfcast.operators.vocabulary import rank_levels
from shelfcast.presets import Forest, TreeSettings
from shelfcast.runtime import checkpoint_rows, checkpoint_in_batches
from shelfcast.spec import LABEL, MAX_BINS, PREDICTION, FeatureSpec

# MLlib samples per partition. Deriving the partitioning from the data alone keeps a
# regressor's samples reproducible on any cluster.
_PARTITION_STEP = 8
_MIN_ROWS_PER_PARTITION = 2_000
_MAX_ROWS_PER_PARTITION = 500_000

# Rows are partitioned by cell, and counted per hash bucket to detect skew. A bucket may hold twice the median row
# count, capped at a fraction of a partition. Its cells get one more salt value per split's worth of rows beyond that.
_CELL_BUCKETS = 4_096
_SPLITS_PER_PARTITION = 256
_MAX_UNSPLIT_FRACTION = 1 / 8

# Spark sorts fastest when the 64-bit sort prefix decides the order, so reserve these bits to order rows within a cell.
_ROW_ORDER_BITS = 24

_SKETCHED_LEVELS = 10_000
_HASH_QUANTILES = 1_000

# Numeric features are already binned. MLlib samples maxBins squared cells to find their
# distinct values, so a high setting only ensures that no bin is missed.
_MLLIB_MAX_BINS = MAX_BINS + 1

_LABEL_STATISTICS = {
    "cell_rows": "count(*)",
    LABEL: f"avg({LABEL})",
    "label_scatter": scatter(LABEL),
    "label_low": f"min({LABEL})",
    "label_high": f"max({LABEL})",
}


@dataclass(frozen=True)
class RegressionMetrics:
    """Regression metrics over ``n`` rows; a metric is ``None`` where it is undefined."""

    n: int
    mse: float | None
    r2: float | None


@dataclass(frozen=True)
class Cells:
    """Encoded cells: ``features``, ``cell_rows``, the mean ``label``, its scatter and range, and slice columns.

    Unaggregated rows with binned numeric features also keep their underlying ``records``, used to train forests.
    """

    layout: FeatureLayout
    table: DataFrame
    merged: bool
    records: DataFrame | None = None
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )
    _forest_lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )
    _expected: dict[Forest, list | None] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def where(self, condition: Column | str) -> Cells:
        """Filter the cells by a condition on the slice columns."""
        records = None if self.records is None else self.records.where(condition)
        return replace(self, table=self.table.where(condition), records=records)

    def split(self, held_out: Column) -> tuple[Cells, Cells]:
        """Split into training and holdout cells by a condition on the slice columns."""
        return self.where(~held_out), self.where(held_out)

    def count_rows(self) -> int:
        """Return the number of input rows these cells represent."""
        return self._totals.n_rows or 0

    def expect(self, forests: Iterable[Forest]) -> None:
        """Register forests that are about to be fitted, so they are all trained in the same passes over the data."""
        with self._forest_lock:
            for forest in forests:
                self._expected.setdefault(forest, None)

    def fit(self, settings: TreeSettings | Estimator, **mllib_params) -> MLlibModel:
        """Train a model on these cells; ``mllib_params`` are extra parameters for the MLlib estimator.

        Empty input yields a model that produces no predictions.
        """
        if self.merged and needs_rows(settings):
            raise ValueError(f"{settings} cannot be trained on merged cells")
        if not self.count_rows():
            return MLlibModel(self.layout, None)
        if isinstance(settings, Estimator):
            return MLlibModel(self.layout, settings.fit(self.table))

        estimator = settings.estimator().setParams(
            weightCol="cell_rows", maxBins=_MLLIB_MAX_BINS, **mllib_params
        )
        if not self._totals.varies:
            # With constant labels, MLlib would split on floating-point noise.
            estimator.setMaxDepth(0)
        if isinstance(settings, Forest):
            trees = self._trees(
                replace(
                    settings, max_depth=mllib_params.get("maxDepth", settings.max_depth)
                )
            )
            forest = to_mllib_forest(
                self.table.sparkSession, trees, self.layout.width, estimator
            )
            return MLlibModel(self.layout, forest)

        # Extra parameters may reference slice columns, which aggregation drops.
        cells = self if mllib_params else self.compact()
        train_df = cells.table
        if cells._totals.n_cells == 1:
            # MLlib rejects a single instance. Adding a zero-weight duplicate does not affect the fit.
            train_df = train_df.unionByName(train_df.withColumn("cell_rows", lit(0)))
        overrides = {}
        if cells.merged and 1 < settings.min_leaf_rows <= self.count_rows() / 2:
            # MLlib would count cells, not rows, so limit by weight. Subtract half a row to allow for rounding error.
            min_fraction = (settings.min_leaf_rows - 0.5) / self.count_rows()
            overrides = {
                estimator.minInstancesPerNode: 1,
                estimator.minWeightFractionPerNode: min_fraction,
            }
        regressor = estimator.fit(train_df, overrides)
        for param in overrides:
            regressor.set(regressor.getParam(param.name), estimator.getOrDefault(param))
        return MLlibModel(self.layout, regressor)

    def accuracies(self, models: Sequence[MLlibModel]) -> list[RegressionMetrics]:
        """Evaluate all models on these cells in a single pass that builds each feature vector once."""
        if not models:
            return []
        df = self.compact().table
        prediction_cols = [f"_{PREDICTION}_{i}" for i in range(len(models))]
        for model, name in zip(models, prediction_cols):
            df = model.predict(df).select(
                *map(quoted, df.columns), col(PREDICTION).alias(name)
            )
        return cell_accuracy(df, [col(name) for name in prediction_cols])

    def compact(self) -> Cells:
        """Aggregate binned rows into cells without slice columns; the result is cached and shared by all callers."""
        if self.merged or not self.layout.is_binned:
            return self
        with self._lock:
            return self._compact

    def _trees(self, forest: Forest) -> list[list[TreeNode]]:
        def train_forests(forests: Sequence[Forest]) -> list[list[list[TreeNode]]]:
            configs = [
                config if self._totals.varies else replace(config, max_depth=0)
                for config in forests
            ]
            return grow_forests(blocks, self.layout, configs)

        with self._forest_lock:
            blocks = self._blocks
            pending = [
                config for config, trees in self._expected.items() if trees is None
            ]
            if forest in pending and len(pending) > 1:
                self._expected.update(zip(pending, train_forests(pending)))
            cached_trees = self._expected.pop(forest, None)
        return cached_trees or train_forests([forest])[0]

    @cached_property
    def _compact(self) -> Cells:
        codes = [col(quoted(code)) for code in self.layout.codes]
        num_partitions = min(
            _choose_num_partitions(self.count_rows()),
            _get_shuffle_partitions(self.table),
        )
        cells = aggregate(self.table, codes, _LABEL_STATISTICS).repartition(
            num_partitions, *codes
        )
        by_predictor = dict(zip(self.layout.spec.predictors, codes))
        sorted_df = cells.sortWithinPartitions(
            *map(by_predictor.get, _sort_predictors_by_cardinality(self.layout))
        )
        return Cells(
            self.layout,
            _with_features(self.layout, checkpoint_rows(sorted_df)),
            merged=True,
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return checkpoint_rows(pack_rows(self.records, build_key_fields(self.layout)))

    @cached_property
    def _totals(self) -> Row:
        totals = alias_expressions(
            n_cells="count(*)",
            n_rows="sum(cell_rows)",
            varies="min(label_low) < max(label_high)",
        )
        return self.table.agg(*totals).first()


@dataclass(frozen=True)
class CellEncoder:
    """Encodes rows as cells, using statistics collected in an initial pass over the data.

    Attributes:
        layout: The category levels and bin edges.
        partitions: The number of partitions for unaggregated rows.
        frequent: The hashes of rows with too many exact duplicates for one partition.
    """

    layout: FeatureLayout
    partitions: int
    frequent: tuple[int, ...]

    @classmethod
    def fit(
        cls, df: DataFrame, spec: FeatureSpec, is_train: Column | None = None
    ) -> CellEncoder:
        """Learn the levels from all usable rows, and everything else from the rows matching ``is_train``."""
        # Sketches do not share subexpressions, so without this flag each would rehash the key to find a row's split.
        flagged_df = df.withColumn(
            "_trains", lit(True) if is_train is None else is_train
        )
        is_train = col("_trains")
        sketches = [
            f"approx_top_k({quoted(name)}, {_SKETCHED_LEVELS}, {_SKETCHED_LEVELS})"
            for name in spec.categories
        ]
        n_rows, n_train, hash_quantiles, thresholds, top_levels = flagged_df.agg(
            F.count("*"),
            count_if(is_train),
            approx_quantiles(when(is_train, _row_hash(df, spec)), _HASH_QUANTILES),
            array(
                *(
                    approx_quantiles(when(is_train, col(column)), spec.bins)
                    for column in spec.numbers
                )
            ),
            array(*map(expr, sketches)),
        ).first()

        level_counts = [
            pd.Series(dict(entries or ()), dtype="int64") for entries in top_levels
        ]
        # The sketches are exact if they account for every row. If they overflow, fall back to a full count.
        if (
            all(counts.sum() == n_rows for counts in level_counts)
            and sum(map(len, level_counts)) <= spec.max_levels
        ):
            levels = dict(zip(spec.categories, map(rank_levels, level_counts)))
        else:
            levels = FeatureLayout.fit(df, spec).levels
        num_partitions = _choose_num_partitions(n_train)
        skew_threshold = max(2, _HASH_QUANTILES / num_partitions)
        hot_hashes = tuple(
            int(value)
            for value, count in Counter(hash_quantiles).items()
            if count > skew_threshold
        )
        edges = dict(zip(spec.numbers, map(distinct_edges, thresholds)))
        return cls(FeatureLayout(spec, levels, edges), num_partitions, hot_hashes)

    def without_bins(self) -> CellEncoder:
        """Return a copy of this encoder that leaves numeric features unbinned."""
        return replace(self, layout=replace(self.layout, edges={}))

    def single_rows(
        self,
        df: DataFrame,
        slices: Mapping[str, Column],
        passthrough: Mapping[str, Column] | None = None,
    ) -> Cells:
        """Encode each row as its own cell, in an order that is independent of the input order.

        ``slices`` and ``passthrough`` both add columns. Slices have low cardinality and are used to filter cells.
        """
        layout = self.layout
        spec = self.layout.spec
        row_hash = _row_hash(df, self.layout.spec)
        extra_cols = {**slices, **(passthrough or {})}
        duplicate_id = when(
            row_hash.isin(*self.frequent), monotonically_increasing_id()
        )
        row_stats = alias_expressions(
            cell_rows="1L", label_scatter="0D", label_low=LABEL, label_high=LABEL
        )
        if not layout.is_binned:
            partition_key = duplicate_id.otherwise(row_hash).alias("_place")
            projected_df = df.select(
                partition_key, *_alias_slices(extra_cols), *spec.predictors, LABEL
            )
            encoded_df = self._encoded(
                projected_df.repartition(self.partitions, "_place").drop("_place")
            )
            return Cells(layout, encoded_df.select("*", *row_stats), merged=False)
        salted_hash = xxhash64(*_get_identity_columns(df, spec), duplicate_id).alias(
            ROW_HASH
        )
        projected_df = df.select(
            salted_hash, *_alias_slices(extra_cols), *spec.predictors, LABEL
        )
        keyed_df, records = checkpoint_in_batches(
            self._keyed_by_cell(projected_df, list(extra_cols)), len(slices)
        )
        coded_df = keyed_df.select(
            *extra_cols,
            *(code.column() for code in build_key_fields(layout)),
            LABEL,
            ROW_HASH,
        )
        return Cells(
            layout,
            _with_features(layout, coded_df).select("*", *row_stats),
            merged=False,
            records=records,
        )

    def merged_cells(
        self,
        df: DataFrame,
        slices: Mapping[str, Column],
        subsets: Sequence[Column] = (),
    ) -> Cells:
        """Aggregate rows into cells, grouped by ``slices`` or by each of the ``subsets``, which may overlap."""
        spec = self.layout.spec
        bin_cols = [bin_column(column) for column in spec.numbers]
        aggregations = {
            # Use the cell's minimum value to represent its bin.
            **{column: f"min({quoted(column)})" for column in spec.numbers},
            **_LABEL_STATISTICS,
        }
        group_keys = [*_alias_slices(slices), *map(col, (*spec.categories, *bin_cols))]
        cells = aggregate(
            with_bins(df, self.layout.edges), group_keys, aggregations, subsets
        )
        # AQE would otherwise coalesce a small table into few partitions, although MLlib does a lot of work per cell.
        partitioned_df = cells.repartition(
            min(self.partitions, _get_shuffle_partitions(df)),
            *spec.categories,
            *bin_cols,
        )
        return Cells(
            self.layout, self._encoded(partitioned_df.drop(*bin_cols)), merged=True
        )

    def _keyed_by_cell(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Add cell keys, then partition and sort by cell, salting skewed cells that would overload a task."""
        layout, spec = self.layout, self.layout.spec
        coded_df = layout.coded(df).withColumn(
            "_cell", F.hash(*spec.categories, *map(bin_column, spec.numbers))
        )
        bucket = pmod("_cell", lit(_CELL_BUCKETS))
        bucket_sizes = dict(coded_df.groupBy(bucket).count().collect())
        bucket_splits = _compute_bucket_splits(
            [bucket_sizes.get(i, 0) for i in range(_CELL_BUCKETS)], self.partitions
        )
        salted_key = F.hash(
            "_cell", pmod(ROW_HASH, array_literal(bucket_splits, "int")[bucket])
        )
        words = pack_key_words(build_key_fields(layout))
        keyed_df = coded_df.where(SCORABLE).select(
            salted_key.alias("_place"), *keep, *_alias_slices(words), LABEL, ROW_HASH
        )
        partitioned_df = keyed_df.repartition(self.partitions, "_place").drop("_place")
        sort_prefix = shiftleft(xxhash64(*words), _ROW_ORDER_BITS) + pmod(
            ROW_HASH, lit(2**_ROW_ORDER_BITS)
        )
        return partitioned_df.sortWithinPartitions(sort_prefix, *words, LABEL, ROW_HASH)

    def _encoded(self, table: DataFrame) -> DataFrame:
        """Sort and featurize rows, low-cardinality predictors first so adjacent rows share tree paths, which is faster.

        The result is checkpointed so that losing an executor during a long fit does not rescan the input.
        """
        layout, spec = self.layout, self.layout.spec
        sorted_df = table.sortWithinPartitions(
            *_sort_predictors_by_cardinality(layout), LABEL
        )
        return checkpoint_rows(layout.featurize(sorted_df).drop(*spec.predictors))


def needs_rows(settings: TreeSettings | Estimator) -> bool:
    """Return whether a model needs unaggregated rows: it samples or counts them, or is an arbitrary estimator."""
    return isinstance(settings, Estimator | Forest) or settings.min_leaf_rows > 1


def build_training_cells(
    df: DataFrame,
    spec: FeatureSpec,
    models: Sequence[TreeSettings],
    slices: Mapping[str, Column] | None = None,
    bins_from: Column | None = None,
) -> Cells:
    """Encode usable rows as cells suitable for training all ``models``, in two or three passes over the data."""
    encoder = CellEncoder.fit(df, spec, bins_from)
    return (
        encoder.single_rows if any(map(needs_rows, models)) else encoder.merged_cells
    )(df, slices or {})


def split_cells(
    df: DataFrame, spec: FeatureSpec, models: Sequence[TreeSettings], held_out: Column
) -> tuple[Cells, Cells]:
    """Build training and holdout cells with a shared encoding, learning the bins from the training set."""
    return build_training_cells(
        df, spec, models, {"held_out": held_out}, bins_from=~held_out
    ).split(col("held_out"))


def cell_accuracy(
    cells: DataFrame, predictions: Sequence[Column]
) -> list[RegressionMetrics]:
    """Compute metrics for each prediction column over the rows that the cells represent, in one aggregation."""
    scored_df = cells.withColumns(
        {f"prediction_{i}": value for i, value in enumerate(predictions)}
    )
    errors = [
        f"sum(label_scatter + cell_rows * power({LABEL} - prediction_{i}, 2))"
        for i in range(len(predictions))
    ]
    totals_df = scored_df.agg(
        *alias_expressions(
            sse=f"array({', '.join(errors)})",
            n="zeroifnull(sum(cell_rows))",
            sst=f"sum(label_scatter) + {between_group_scatter('cell_rows', LABEL)}",
            low="min(label_low)",
            high="max(label_high)",
        )
    )
    r2 = r_squared_from_sums("error", "sst", "low", "high")
    metrics_df = totals_df.selectExpr(
        f"transform(sse, error -> struct(n, try_divide(error, n), {r2}))"
    )
    return [RegressionMetrics(*metrics) for metrics in metrics_df.first()[0]]


def _alias_slices(slices: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in slices.items()]


def _compute_bucket_splits(sizes: Sequence[int], num_partitions: int) -> list[int]:
    """Return the number of splits (salt values) for each bucket's cells, given the row counts of all buckets."""
    rows_per_partition = sum(sizes) // num_partitions
    max_unsplit_rows = min(
        2 * median_low(sizes), int(rows_per_partition * _MAX_UNSPLIT_FRACTION)
    )
    return [
        1
        + max(size - max_unsplit_rows, 0)
        // (1 + rows_per_partition // _SPLITS_PER_PARTITION)
        for size in sizes
    ]


def _sort_predictors_by_cardinality(layout: FeatureLayout) -> list[str]:
    return sorted(
        layout.spec.predictors,
        key=lambda column: len(layout.levels.get(column, range(layout.spec.bins))),
    )


def _with_features(layout: FeatureLayout, coded_df: DataFrame) -> DataFrame:
    return layout.assemble(coded_df, coded_df.columns, lit(True))


def _get_identity_columns(df: DataFrame, spec: FeatureSpec) -> list[str]:
    return [*([spec.key] if spec.key in df.columns else []), *spec.predictors, LABEL]


def _row_hash(df: DataFrame, spec: FeatureSpec) -> Column:
    return F.hash(*_get_identity_columns(df, spec))


def _choose_num_partitions(n_rows: int) -> int:
    """Return a multiple of ``_PARTITION_STEP``, so the last wave of tasks tends to be full; fewer for a tiny table."""
    steps = math.ceil((1 + n_rows) / (_PARTITION_STEP * _MAX_ROWS_PER_PARTITION))
    return min(steps * _PARTITION_STEP, 1 + n_rows // _MIN_ROWS_PER_PARTITION)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
