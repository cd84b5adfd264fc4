"""Exact linear models with one extra high-cardinality categorical column (up to millions of levels).

Each row sets at most one indicator of that column, the *entity*, so given the shared coefficients,
each entity's coefficient follows from its rows' residuals. Spark eliminates the entities independently
(a Schur complement), reducing the problem to the width of the shared features. Ridge takes one
pass over per-entity aggregates; lasso takes several to find the active set of entities.
The entity coefficients stay in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    signum,
    when,
    zeroifnull,
)

from shelfcast.functions.nested import make_struct
from shelfcast.functions.statistics import alias_expressions
from shelfcast.operators import penalized
from shelfcast.operators.blocks import total
from shelfcast.operators.linear import LinearModel, standardising_scale
from shelfcast.operators.lookup import join_lookup
from shelfcast.operators.moments import (
    MAX_COLLECTED_PAIRS,
    Moments,
    compute_split_moments,
)
from shelfcast.operators.scatter import LinearCombination, OuterProduct
from shelfcast.presets import Linear
from shelfcast.runtime import checkpoint_rows
from shelfcast.spec import LABEL, PREDICTION, FeatureSpec

# Maximum number of entity profile values a task holds in dense form at a time.
_MAX_DENSE_VALUES = 2_000_000
# A negligible ridge penalty that selects the minimum-norm solution when the optimum is not unique.
_TIE_BREAKER = 3e-8
# Keeps lasso steps finite while the active set of entities is still unknown.
_DAMPING = 1e-3
_STEP_SIZES = np.append(0.5 ** np.arange(30), 0)
_MAX_STEPS = 200


@dataclass(frozen=True)
class WideLinearModel:
    """A linear model whose entity coefficients are stored in a DataFrame.

    Attributes:
        shared: The intercept and the coefficients of the shared (non-entity) features.
        entity: The name of the high-cardinality categorical column.
        effects: The entity column and ``coefficient``, for every entity in the input data.
    """

    shared: LinearModel
    entity: str
    effects: DataFrame

    def coefficient_table(self) -> DataFrame:
        """Return ``feature`` and ``coefficient`` for the full model; entities are named ``column=value``."""
        feature_name = concat(lit(f"{self.entity}="), col(self.entity).cast("string"))
        shared_df = self.shared.coefficient_table(self.effects.sparkSession).select(
            "feature", "coefficient"
        )
        return shared_df.unionByName(
            self.effects.select(feature_name.alias("feature"), "coefficient")
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; null and unseen entities fall back to the shared model's prediction."""
        joined_df = join_lookup(
            self.shared.score(df), self.effects, self.entity, "_effect"
        )
        return joined_df.withColumn(
            PREDICTION, col(PREDICTION) + zeroifnull("_effect.coefficient")
        ).drop("_effect")


@dataclass(frozen=True)
class WideFit:
    """A fitted model with its feature and row counts, final objective value and hold-out R-squared."""

    model: WideLinearModel
    n_features: int
    n_train: int
    n_holdout: int
    objective: float | None
    r2: float | None


def fit_wide(
    df: DataFrame,
    spec: FeatureSpec,
    entity: str,
    held_out: Column,
    candidates: Iterable[Linear],
) -> dict[Linear, WideFit]:
    """Fit each candidate on the features of ``spec`` plus an indicator for every value of ``entity``.

    The input is scanned three times in total for all candidates. If the optimum is not unique, the
    solution whose standardised coefficients have the smallest norm is used.
    """
    train, holdout = compute_split_moments(df, spec, held_out)
    if train.sst:
        profiles = _build_entity_profiles(df.where(~held_out), train, entity)
        shared_models = {
            settings: _fit_shared_model(train, profiles, settings)
            for settings in candidates
        }
    else:
        shared_models = {
            settings: LinearModel.from_moments(train, settings)
            for settings in candidates
        }
    residuals = checkpoint_rows(
        _aggregate_residuals(
            train.layout.index(df), entity, held_out, shared_models.values()
        )
    )

    fits = {}
    for index, (settings, model) in enumerate(shared_models.items()):
        model_residuals = residuals.select(
            entity, "n_train", "n_holdout", f"model_{index}.*"
        )
        effects = _Penalty(train.n, *settings.penalties(train.sd[-1])).with_effects(
            model_residuals, entity
        )
        n_entities, gain, sse = effects.agg(
            count(entity),
            F.sum("gain"),
            expr(
                "sum(holdout_squares - 2 * coefficient * holdout_sum + n_holdout * power(coefficient, 2))"
            ),
        ).first()
        fits[settings] = WideFit(
            WideLinearModel(
                model,
                entity,
                effects.where(isnotnull(entity)).select(entity, "coefficient"),
            ),
            n_features=train.layout.width + n_entities,
            n_train=train.n,
            n_holdout=holdout.n,
            objective=(
                max(model.objective(train, settings) - gain / train.n, 0.0)
                if train.n
                else None
            ),
            r2=1 - sse / holdout.sst if train.n and holdout.sst else None,
        )
    return fits


@dataclass(frozen=True)
class _Penalty:
    """The L1 and L2 penalties of a fit on ``n`` rows, applied per entity.

    An entity's optimal coefficient is its soft-thresholded residual sum divided by its Hessian diagonal entry.
    Its *gain*, the reduction in ``n`` times the objective, is half the coefficient times that sum.
    """

    n: int
    l1: float
    l2: float

    def threshold(self, row_counts: np.ndarray | Column) -> np.ndarray | Column:
        return self.l1 * (row_counts * (self.n - row_counts)) ** 0.5

    def diagonal(self, row_counts: np.ndarray | Column) -> np.ndarray | Column:
        return row_counts * (1 + self.l2 * (1 - row_counts / max(self.n, 1)))

    def shrunk(self, residual_sums: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
        return np.sign(residual_sums) * np.maximum(
            np.abs(residual_sums) - self.threshold(row_counts), 0
        )

    def with_effects(self, residuals: DataFrame, entity: str) -> DataFrame:
        """Add ``coefficient`` and ``gain``; both are 0 if the entity's indicator is constant in the training set."""
        row_count = col("n_train").cast("double")
        thresholded_sum = signum("train_sum") * greatest(
            F.abs("train_sum") - self.threshold(row_count), lit(0.0)
        )
        has_variance = isnotnull(entity) & row_count.between(1, self.n - 1)
        coefficient = when(
            has_variance, thresholded_sum / self.diagonal(row_count)
        ).otherwise(0.0)
        return residuals.withColumns(
            {"coefficient": coefficient, "gain": coefficient * thresholded_sum / 2}
        )


@dataclass(frozen=True, eq=False)
class _EntityBatch:
    """A batch of entity profiles: per-entity sums of the centred features, the centred label and a constant 1.

    A *point* is a vector with one weight per term, such that the weighted sum is a row's residual.
    Indicators are stored uncentred to keep profiles sparse; ``shift`` holds their means.
    """

    rows: np.ndarray
    owners: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    shift: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, shift: np.ndarray) -> _EntityBatch:
        entity_indices = np.repeat(
            np.arange(len(batch)), batch["profile"].value_lengths()
        )
        positions, values = (
            field.to_numpy() for field in batch["profile"].flatten().flatten()
        )
        return cls(
            batch["n_train"].to_numpy(), entity_indices, positions, values, shift
        )

    def residual_sums(self, point: np.ndarray) -> np.ndarray:
        uncentred = np.bincount(
            self.owners, self.values * point[self.positions], len(self.rows)
        )
        return uncentred - self.rows * (self.shift @ point)

    def weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        uncentred = np.bincount(
            self.positions, self.values * weights[self.owners], len(self.shift)
        )
        return uncentred - self.shift * (self.rows @ weights)

    def dense(self) -> np.ndarray:
        profiles = -np.outer(self.rows, self.shift)
        profiles[self.owners, self.positions] += self.values
        return profiles


@dataclass(frozen=True, eq=False)
class _EntityElimination:
    """Computes an entity batch's contribution to the reduced problem around ``point``. Methods run in tasks."""

    penalty: _Penalty
    shift: np.ndarray
    point: np.ndarray

    def pull(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the gradient of the entity gains."""
        entities = _EntityBatch.of(batch, self.shift)
        return entities.weighted_sum(
            self._shrunk(entities, self.point) / self.penalty.diagonal(entities.rows)
        )

    def product(self, vector: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return the Hessian-vector product of the entity gains."""
        entities = _EntityBatch.of(batch, self.shift)
        return entities.weighted_sum(
            self._weights(entities) * entities.residual_sums(vector)
        )

    def curvature(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the flattened Hessian of the entity gains."""
        chunk_size = max(1, _MAX_DENSE_VALUES // len(self.shift))
        chunks = (
            _EntityBatch.of(batch.slice(i, chunk_size), self.shift)
            for i in range(0, len(batch), chunk_size)
        )
        weighted_chunks = (
            chunk.dense() * np.sqrt(self._weights(chunk))[:, None] for chunk in chunks
        )
        return np.ravel(sum(profiles.T @ profiles for profiles in weighted_chunks))

    def along(self, direction: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return the gain at each step size, followed by the number of coefficient sign changes for a full step."""
        entities = _EntityBatch.of(batch, self.shift)
        residual_sums = entities.residual_sums(self.point) + np.outer(
            _STEP_SIZES, entities.residual_sums(direction)
        )
        thresholded_sums = self.penalty.shrunk(residual_sums, entities.rows)
        sign_changes = np.count_nonzero(
            np.sign(thresholded_sums[0]) != np.sign(thresholded_sums[-1])
        )
        return np.append(
            thresholded_sums**2 @ (0.5 / self.penalty.diagonal(entities.rows)),
            sign_changes,
        )

    def _shrunk(self, entities: _EntityBatch, point: np.ndarray) -> np.ndarray:
        return self.penalty.shrunk(entities.residual_sums(point), entities.rows)

    def _weights(self, entities: _EntityBatch) -> np.ndarray:
        is_active = (self._shrunk(entities, self.point) != 0) | (self.penalty.l1 == 0)
        return is_active / self.penalty.diagonal(entities.rows)


@dataclass(frozen=True, eq=False)
class _ExplainedScatter:
    """The part of the feature and label scatter matrix that is explained by the entities."""

    profiles: DataFrame | pa.Table
    elimination: _EntityElimination

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product, including the intercept row and column."""
        return total(
            self.profiles, partial(self.elimination.product, vector), len(vector)
        )

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return self.times(np.append(vector, 0))[:-1]

    def dense(self) -> np.ndarray:
        size = len(self.elimination.point)
        return total(self.profiles, self.elimination.curvature, size * size).reshape(
            size, size
        )[:-1, :-1]


def _build_entity_profiles(
    df: DataFrame, train: Moments, entity: str
) -> DataFrame | pa.Table:
    """Aggregate ``n_train`` and the sparse ``_EntityBatch`` sums for each entity with a non-constant indicator.

    Sums are partially aggregated before the shuffle, and a profile has at most one entry per
    feature, so frequent entities do not cause skew.
    """
    layout = train.layout
    columns = {
        layout.positions(column)[0]: column for column in layout.spec.numbers
    } | {layout.width: LABEL}
    entries = [
        (lit(position), col(column) - train.mean[position])
        for position, column in columns.items()
    ]
    indicator_positions = [
        lit(layout.width + 1),
        *map(layout.hot_position, layout.levels),
    ]
    entries += [(position, lit(1.0)) for position in indicator_positions]
    pairs = array(
        *(make_struct(position=position, value=value) for position, value in entries)
    )
    exploded_df = (
        layout.index(df.where(isnotnull(entity)))
        .select(entity, inline(pairs))
        .where("position IS NOT NULL")
    )
    sums_df = exploded_df.groupBy(entity, "position").agg(F.sum("value").alias("value"))
    profiles = sums_df.groupBy(entity).agg(
        *alias_expressions(
            profile="collect_list(struct(position, value))",
            n_train="max_by(value, position)",
        )
    )
    checkpointed_df = checkpoint_rows(
        profiles.where(col("n_train") < train.n).drop(entity)
    )
    # Systems too wide to factorise need hundreds of matrix-vector products; collect small inputs to avoid a job each.
    is_iterative = layout.width >= penalized.MAX_DIRECT_WIDTH
    if (
        is_iterative
        and checkpointed_df.select(explode("profile")).count() <= MAX_COLLECTED_PAIRS
    ):
        return checkpointed_df.toArrow().combine_chunks()
    return checkpointed_df


def _fit_shared_model(
    train: Moments, profiles: DataFrame | pa.Table, settings: Linear
) -> LinearModel:
    l1, l2 = settings.penalties(train.sd[-1])
    point = _minimise_objective(
        train, profiles, _Penalty(train.n, l1, max(l2, _TIE_BREAKER))
    )
    if not settings.reg_param:
        # Extrapolate to zero penalty, since even a tiny one biases nearly collinear features.
        point = 2 * point - _minimise_objective(
            train, profiles, _Penalty(train.n, 0, 2 * _TIE_BREAKER)
        )
    return LinearModel.from_coefficients(train, -point[:-2], offset=-point[-1])


def _minimise_objective(
    train: Moments, profiles: DataFrame | pa.Table, penalty: _Penalty
) -> np.ndarray:
    """Minimise with Newton's method. The objective is quadratic as long as no entity coefficient changes sign."""
    shift = np.zeros(train.layout.width + 2)
    for positions in map(train.layout.positions, train.layout.levels):
        shift[positions] = train.mean[positions]
    point = np.append(np.zeros(train.layout.width), [1.0, 0.0])
    if not penalty.l1:
        return _compute_newton_iterate(
            train, profiles, _EntityElimination(penalty, shift, point), damping=0
        )

    # Warm start with a fully damped step, which fits only the shared features.
    point = _compute_newton_iterate(
        train, pa.table({}), _EntityElimination(penalty, shift, point), damping=1
    )
    damping = _DAMPING
    for _ in range(_MAX_STEPS):
        elimination = _EntityElimination(penalty, shift, point)
        candidate = _compute_newton_iterate(train, profiles, elimination, damping)
        *gains, sign_changes = total(
            profiles,
            partial(elimination.along, candidate - point),
            len(_STEP_SIZES) + 1,
        )
        objectives = (
            np.fromiter(
                _iter_line_search_objectives(train, penalty, point, candidate - point),
                float,
            )
            - gains
        )
        has_converged = (
            not sign_changes or objectives[-1] - objectives.min() <= 1e-15 * train.sst
        )
        point = (
            point + _STEP_SIZES[objectives.argmin()] * (candidate - point)
            if sign_changes
            else candidate
        )
        if has_converged and not damping:
            return point
        damping = 0 if has_converged else _DAMPING
    raise penalized.ConvergenceError(
        f"the entities' coefficients did not settle in {_MAX_STEPS} steps"
    )


def _compute_newton_iterate(
    train: Moments,
    profiles: DataFrame | pa.Table,
    elimination: _EntityElimination,
    damping: float,
) -> np.ndarray:
    """Minimise the objective with quadratically approximated entity gains, scaling their Hessian by ``1 - damping``."""
    explained = _ExplainedScatter(profiles, elimination)
    hessian_weight = 1 - damping
    size = len(elimination.point)
    label_basis, intercept_basis = np.eye(2, size, size - 2)
    # Gradient of the objective at the point where all coefficients are zero.
    gradient = np.append(train.label_scatter, 0) - total(
        profiles, elimination.pull, size
    )
    if (elimination.point != label_basis).any():
        gradient -= hessian_weight * explained.times(label_basis - elimination.point)

    # The intercept is not penalised, so it is eliminated too.
    coupling = train.n * intercept_basis - hessian_weight * explained.times(
        intercept_basis
    )
    terms = (
        (1.0, train.scatter),
        (-hessian_weight, explained),
        (-1 / coupling[-1], OuterProduct(coupling[:-1])),
    )
    scale = standardising_scale(train)
    target = (
        scale * (gradient - coupling * (gradient[-1] / coupling[-1]))[:-1] / train.n
    )
    weights = penalized.solve_elastic_net(
        LinearCombination(terms, scale / train.n**0.5),
        target,
        elimination.penalty.l1,
        elimination.penalty.l2,
    )
    residual_weights = -scale * weights
    return label_basis + np.append(
        residual_weights,
        -(gradient[-1] + coupling[:-1] @ residual_weights) / coupling[-1],
    )


def _iter_line_search_objectives(
    train: Moments, penalty: _Penalty, point: np.ndarray, direction: np.ndarray
) -> Iterator[float]:
    """Yield ``n`` times the objective, without entity coefficients, at each step size along ``direction``."""
    point_product, direction_product = (
        train.scatter @ vector[:-1] for vector in (point, direction)
    )
    for step_size in _STEP_SIZES:
        candidate = point + step_size * direction
        squared_error = (
            candidate[:-1] @ (point_product + step_size * direction_product)
            + train.n * candidate[-1] ** 2
        )
        weights = candidate[:-2] * train.sd[:-1]
        yield squared_error / 2 + train.n * (
            penalty.l1 * np.abs(weights).sum() + penalty.l2 * weights @ weights / 2
        )


def _aggregate_residuals(
    indexed: DataFrame, entity: str, held_out: Column, models: Iterable[LinearModel]
) -> DataFrame:
    """Aggregate by entity: training and hold-out row counts, and a ``model_<i>`` struct of residual sums per model."""
    residuals = {
        f"model_{index}": col(LABEL) - model.prediction()
        for index, model in enumerate(models)
    }
    agg_exprs = {
        name: f"""named_struct(
            'train_sum', sum(IF(held_out, 0, {name})),
            'holdout_sum', sum(IF(held_out, {name}, 0)),
            'holdout_squares', sum(IF(held_out, {name} * {name}, 0)))"""
        for name in residuals
    }
    residuals_df = indexed.withColumns({"held_out": held_out, **residuals})
    return residuals_df.groupBy(entity).agg(
        *alias_expressions(
            n_train="count_if(NOT held_out)",
            n_holdout="count_if(held_out)",
            **agg_exprs,
        )
    )
