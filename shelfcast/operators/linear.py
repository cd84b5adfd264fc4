"""Least squares, ridge, lasso and elastic net, fitted from moments and scored with column expressions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from shelfcast.functions.nested import array_literal
from shelfcast.operators.features import SCORABLE, FeatureLayout
from shelfcast.operators.moments import Moments, compute_moments
from shelfcast.operators.penalized import solve_elastic_net
from shelfcast.operators.scatter import scale_matrix
from shelfcast.operators.vocabulary import index_column
from shelfcast.presets import Linear
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import PREDICTION, FeatureSpec

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model in original units, with the training means of its features."""

    layout: FeatureLayout
    intercept: float
    coefficients: tuple[float, ...]
    feature_means: tuple[float, ...]
    n_train: int

    @classmethod
    def from_moments(
        cls, train: Moments, settings: Linear, leave_out: Sequence[str] = ()
    ) -> LinearModel:
        """Fit a model from the training moments.

        Constant features and features of the predictors in ``leave_out`` get a coefficient of 0.
        """
        scale = standardising_scale(train)
        n = max(train.n, 1)
        for predictor in leave_out:
            scale[train.layout.positions(predictor)] = 0
        correlation = scale_matrix(train.scatter, scale / n**0.5)
        target = scale * train.label_scatter / n
        weights = solve_elastic_net(
            correlation, target, *settings.penalties(train.sd[-1])
        )
        return cls.from_coefficients(train, scale * weights)

    @classmethod
    def from_coefficients(
        cls, train: Moments, coefficients: np.ndarray, offset: float = 0.0
    ) -> LinearModel:
        """Build a model that predicts the mean label plus ``offset`` at the training feature means."""
        # Adding zero normalises -0.0 to 0.0.
        means = train.mean[:-1]
        coefficients = coefficients[: train.layout.width] + 0
        intercept = float(train.mean[-1] + offset - coefficients @ means)
        return cls(
            train.layout,
            intercept,
            tuple(coefficients.tolist()),
            tuple(means.tolist()),
            train.n,
        )

    @property
    def baseline(self) -> float:
        """The prediction at the training feature means, which is the mean label."""
        return self.intercept + float(np.dot(self.coefficients, self.feature_means))

    def terms(self) -> list[tuple[str, float | None]]:
        """Return each feature's name and coefficient, then the intercept (``None`` without training rows)."""
        return [
            *zip(self.layout.names, self.coefficients),
            ("intercept", self.intercept if self.n_train else None),
        ]

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return ``terms`` as a DataFrame with ``feature``, ``coefficient`` and ``n_train`` columns."""
        terms = [(*term, self.n_train) for term in self.terms()]
        return create_local_dataframe(
            spark, terms, "feature string, coefficient double, n_train bigint"
        )

    def mse(self, moments: Moments) -> float | None:
        """Return the mean squared error from ``moments``, or ``None`` if the training or evaluation set is empty."""
        if not (self.n_train and moments.n):
            return None
        residual_weights = np.append(np.negative(self.coefficients), 1.0)
        bias = residual_weights @ moments.mean - self.intercept
        return float(
            max(residual_weights @ (moments.scatter @ residual_weights), 0) / moments.n
            + bias**2
        )

    def r2(self, moments: Moments) -> float | None:
        """Return R-squared from ``moments``, or ``None`` if the MSE is undefined or the labels are constant."""
        mse = self.mse(moments)
        return (
            None
            if mse is None or moments.sst == 0
            else 1 - mse * moments.n / moments.sst
        )

    def objective(self, train: Moments, settings: Linear) -> float | None:
        """Evaluate the regularised objective defined by ``settings`` at this model's coefficients."""
        mse = self.mse(train)
        if mse is None or train.sst == 0:
            return mse
        weights = self.coefficients * train.sd[:-1]
        l1 = np.abs(weights).sum()
        l2 = weights @ weights / (2 * train.sd[-1])
        return float(
            mse / 2
            + settings.reg_param
            * (settings.l1_ratio * l1 + (1 - settings.l1_ratio) * l2)
        )

    def effect(self, predictor: str) -> Column:
        """Return a predictor's contribution relative to ``baseline``, for rows from ``layout.index``."""
        positions = self.layout.positions(predictor)
        coefficients = [self.coefficients[position] for position in positions]
        means = [self.feature_means[position] for position in positions]
        if predictor not in self.layout.levels:
            return (col(predictor) - means[0]) * coefficients[0]
        mean_contribution = float(np.dot(coefficients, means))
        level_effects = [
            coefficient - mean_contribution for coefficient in (*coefficients, 0.0)
        ]
        return get(
            array_literal(level_effects, "double"),
            col(index_column(predictor)).cast("int"),
        )

    def prediction(self) -> Column:
        """Return the prediction expression for rows from ``layout.index``; null for unscorable rows."""
        if not self.n_train:
            return lit(None).cast("double")
        total = sum(map(self.effect, self.layout.spec.predictors), lit(self.baseline))
        return when(col(SCORABLE), total)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a raw batch or streaming DataFrame; null for unscorable rows."""
        df = df.drop(PREDICTION)
        return self.layout.index(df).select(
            *df.columns, self.prediction().alias(PREDICTION)
        )

    def explain(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``baseline``, one ``<predictor>_effect`` per predictor, and their sum for each scorable row."""
        effects = [
            self.effect(column).alias(f"{column}_effect")
            for column in self.layout.spec.predictors
        ]
        return (
            self.layout.index(df)
            .where(SCORABLE)
            .select(
                *passthrough_cols,
                lit(self.baseline).alias("baseline"),
                *effects,
                self.prediction().alias(PREDICTION),
            )
        )


def standardising_scale(train: Moments) -> np.ndarray:
    """Return factors converting standardised coefficients to original units; 0 for constant features and the label."""
    sd = np.append(train.sd[:-1], 0)
    return np.divide(1, sd, out=np.zeros_like(sd), where=sd > 0)


def fit_linear(df: DataFrame, spec: FeatureSpec, settings: Linear) -> LinearModel:
    """Fit vocabularies and coefficients in one pass over the usable rows, for any number of features."""
    train = compute_moments(df, spec).moments()
    if not train.n:
        logger.warning(
            "there are no usable rows to train on, so the model will score nothing"
        )
    return LinearModel.from_moments(train, settings)
