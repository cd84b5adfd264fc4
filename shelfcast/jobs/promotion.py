"""Model registry and champion/challenger promotion based on test error."""

from __future__ import annotations

import json
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.operators.evaluation import regression_metrics
from shelfcast.operators.features import SCORABLE
from shelfcast.operators.linear import LinearModel, fit_linear
from shelfcast.operators.training import Model
from shelfcast.presets import Linear
from shelfcast.runtime import checkpoint_rows
from shelfcast.sources import files
from shelfcast.sources.models import load_model, save_model
from shelfcast.sources.parts import PartSequence
from shelfcast.spec import LABEL, FeatureSpec

TEST_PERIOD = timedelta(weeks=4)

REQUIRED_RATIO = 0.999999
"""The candidate-to-deployed RMSE ratio must be below this, so rounding error cannot trigger a promotion."""


class EvaluationResult(NamedTuple):
    """A model's training and test row counts and its test RMSE, which is ``None`` if there are no test rows."""

    n_train: int
    n_test: int
    rmse: float | None


class PromotionResult(NamedTuple):
    """Evaluation results for both models, and whether the candidate was promoted."""

    deployed: EvaluationResult
    candidate: EvaluationResult
    promoted: bool


class ModelRegistry:
    """A file-based registry that tracks model versions, their test results and the active version.

    Registering and activating a version are separate atomic operations. The registry is
    append-only, so it can be rolled back to an earlier version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._versions = PartSequence(spark, f"{path}/versions")
        self._activations = PartSequence(spark, f"{path}/activations")

    def add(self, model: Model, result: EvaluationResult) -> str:
        """Register a new version without activating it, and return its path."""

        def write_version(path: str) -> None:
            save_model(self.spark, model, path)
            files.write_text(
                self.spark, f"{path}/test.json", json.dumps(result._asdict())
            )

        return self._versions.append(write_version)

    def versions(self) -> dict[str, EvaluationResult]:
        """Return each version's saved evaluation result, keyed by path, oldest first."""
        results = {
            path: files.read_text(self.spark, f"{path}/test.json")
            for path in self._versions.paths()
        }
        return {
            path: EvaluationResult(**json.loads(text)) for path, text in results.items()
        }

    def activate(self, version_path: str) -> None:
        """Set the version at ``version_path`` as the active model for scoring."""
        name = version_path.rpartition("/")[2]
        self._activations.append(
            lambda path: files.write_text(self.spark, f"{path}/version", name)
        )

    def active(self) -> str | None:
        """Return the active version's path for ``load_model``, or ``None`` before the first activation."""
        latest = self._activations.latest()
        return (
            latest
            and f"{self.path}/versions/{files.read_text(self.spark, f'{latest}/version')}"
        )


def promote_if_better(
    registry: ModelRegistry,
    history_df: DataFrame,
    labeled_df: DataFrame,
    spec: FeatureSpec,
    settings: Linear,
    time_col: str,
    test_period: timedelta = TEST_PERIOD,
) -> PromotionResult:
    """Train a candidate on historical and newly labeled data, and promote it if it beats the active model.

    Both inputs must already be filtered with ``usable_rows``. The last ``test_period`` of ``labeled_df``
    by ``time_col`` is held out, and both models are evaluated on the held-out rows that the active model
    can score. An empty registry is first bootstrapped with a model trained only on ``history_df``.
    """
    columns = [LABEL, *spec.predictors]
    labeled_df = checkpoint_rows(labeled_df.select(time_col, *columns))
    in_test_period = col(time_col) >= labeled_df.agg(F.max(time_col)).scalar() - lit(
        test_period
    )
    new_train_df = labeled_df.where(~in_test_period).select(*columns)

    active_path = registry.active()
    deployed = (
        load_model(registry.spark, active_path)
        if active_path
        else fit_linear(history_df, spec, settings)
    )
    test_df = (
        deployed.layout.index(labeled_df.where(in_test_period))
        .where(SCORABLE)
        .select(*columns)
    )
    baseline = _evaluate_model(deployed, test_df)
    if not active_path:
        registry.activate(registry.add(deployed, baseline))

    candidate = fit_linear(
        history_df.select(*columns).unionByName(new_train_df), spec, settings
    )
    result = _evaluate_model(candidate, test_df)
    version_path = registry.add(candidate, result)
    promoted = (
        result.n_test == baseline.n_test > 0
        and result.rmse < REQUIRED_RATIO * baseline.rmse
    )
    if promoted:
        registry.activate(version_path)
    return PromotionResult(baseline, result, promoted)


def _evaluate_model(model: LinearModel, test_df: DataFrame) -> EvaluationResult:
    metrics = regression_metrics(model.score(test_df)).first()
    return EvaluationResult(model.n_train, metrics.n_rows, metrics.rmse)
