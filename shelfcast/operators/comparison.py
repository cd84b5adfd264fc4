"""Compare models of any family on a shared holdout set."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.cells import CellEncoder, Cells, split_cells
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.moments import Moments, compute_split_moments
from shelfcast.operators.training import Model
from shelfcast.presets import Forest, Linear, Settings, TreeSettings
from shelfcast.runtime import run_concurrently, create_local_dataframe
from shelfcast.spec import FeatureSpec

Candidate = Settings | Estimator
"""Settings for a built-in model family, or any MLlib regressor with its default column names."""


class Score(NamedTuple):
    """A model's holdout R-squared; ``None`` if either split is empty or the holdout labels are constant."""

    n_train: int
    n_holdout: int
    r2: float | None


class Trial(NamedTuple):
    """A model fitted on the training set, and its holdout score."""

    model: Model
    score: Score


@dataclass(frozen=True)
class Comparison:
    """The trial result for each candidate, in input order."""

    trials: dict[Candidate, Trial]

    @property
    def scores(self) -> dict[Candidate, Score]:
        return {candidate: trial.score for candidate, trial in self.trials.items()}

    @property
    def best(self) -> Candidate:
        """The candidate with the highest R-squared; ties are broken by input order."""
        return min(self.trials, key=rank_candidates(self.scores).get)

    def parameters(self, candidate: Candidate) -> dict[str, object]:
        """Return all hyperparameters that a candidate was fitted with, including defaults."""
        if isinstance(candidate, Linear):
            return asdict(candidate) | {
                "loss": "squaredError",
                "fit_intercept": True,
                "standardization": True,
            }
        model = self.trials[candidate].model
        regressor = model.regressor or (
            candidate if isinstance(candidate, Estimator) else candidate.estimator()
        )
        params = {
            re.sub("(?<=[a-z])(?=[A-Z])", "_", param.name).lower(): value
            for param, value in regressor.extractParamMap().items()
            if not param.name.endswith("Col")
        }
        if not isinstance(candidate, Estimator):
            # MLlib received pre-binned features, and has no loss parameter for decision trees and forests.
            params = (
                {"loss_type": "squared"} | params | {"max_bins": model.layout.spec.bins}
            )
        return dict(sorted(params.items()))

    def describe(self, candidate: Candidate) -> str:
        """Format the ``parameters`` as ``name=value`` pairs for reports."""
        return ", ".join(
            f"{name}={value}" for name, value in self.parameters(candidate).items()
        )


def compare_models(
    df: DataFrame, spec: FeatureSpec, held_out: Column, candidates: Iterable[Candidate]
) -> Comparison:
    """Fit each candidate independently on the training split of usable rows, and score it on the holdout set.

    All candidates share one vocabulary and one split. The input is scanned once for all linear models
    together, two or three times for all tree models, and twice for all MLlib regressors, which receive
    unbinned numeric features.
    """
    trials = dict.fromkeys(candidates)
    if linear := [candidate for candidate in trials if isinstance(candidate, Linear)]:
        trials |= evaluate_linear_models(
            *compute_split_moments(df, spec, held_out), linear
        )
    if trees := [
        candidate for candidate in trials if isinstance(candidate, TreeSettings)
    ]:
        trials |= evaluate_on_cells(*split_cells(df, spec, trees, held_out), trees)
    if regressors := [
        candidate for candidate in trials if isinstance(candidate, Estimator)
    ]:
        cells = (
            CellEncoder.fit(df, spec, ~held_out)
            .without_bins()
            .single_rows(df, {"held_out": held_out})
        )
        trials |= evaluate_on_cells(*cells.split(col("held_out")), regressors)
    return Comparison(trials)


def evaluate_linear_models(
    train: Moments, holdout: Moments, candidates: Iterable[Linear]
) -> dict[Candidate, Trial]:
    """Fit and score linear models from precomputed moments, without scanning any rows."""
    models = {
        settings: LinearModel.from_moments(train, settings) for settings in candidates
    }
    return {
        settings: Trial(model, Score(train.n, holdout.n, model.r2(holdout)))
        for settings, model in models.items()
    }


def evaluate_on_cells(
    train: Cells, holdout: Cells, candidates: Sequence[TreeSettings | Estimator]
) -> dict[Candidate, Trial]:
    """Fit MLlib models concurrently, with all forests sharing passes over the data, and score them in one pass.

    Non-forest models start first: they are chains of small jobs, which would leave the cluster idle if they ran last.
    """
    n_train = train.count_rows()
    train.expect(candidate for candidate in candidates if isinstance(candidate, Forest))
    fit_order = sorted(
        candidates, key=lambda c: (isinstance(c, Forest), -getattr(c, "num_trees", 0))
    )
    models = run_concurrently(train.table.sparkSession, train.fit, fit_order)
    return {
        candidate: Trial(model, Score(n_train, metrics.n, metrics.r2))
        for candidate, model, metrics in zip(
            fit_order, models, holdout.accuracies(models)
        )
    }


def rank_candidates(scores: Mapping[Candidate, Score]) -> dict[Candidate, int]:
    """Rank candidates from 1 by descending R-squared; ties share a rank and missing scores rank last."""
    r2_values = [score.r2 for score in scores.values() if score.r2 is not None]
    return {
        candidate: 1
        + sum(score.r2 is None or other_r2 > score.r2 for other_r2 in r2_values)
        for candidate, score in scores.items()
    }


def leaderboard(
    spark: SparkSession,
    candidates_by_name: Mapping[str, Candidate],
    comparison: Comparison,
) -> DataFrame:
    """Return the scores and hyperparameters of the named candidates, best first."""
    scores = comparison.scores
    ranks = rank_candidates(scores)
    entries = [
        (name, comparison.describe(candidate), *scores[candidate], ranks[candidate])
        for name, candidate in sorted(
            candidates_by_name.items(), key=lambda entry: ranks[entry[1]]
        )
    ]
    schema = "model string, params string, n_train bigint, n_holdout bigint, r2 double, rank int"
    return create_local_dataframe(spark, entries, schema)
