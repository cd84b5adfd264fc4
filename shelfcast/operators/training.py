"""Fit feature encodings and any type of regressor as a single model."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame

from shelfcast.operators.cells import CellEncoder, needs_rows
from shelfcast.operators.linear import LinearModel, fit_linear
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.moments import compute_split_moments
from shelfcast.presets import Linear, Settings
from shelfcast.spec import FeatureSpec

Model = LinearModel | MLlibModel
"""A fitted model with a ``layout`` and a ``score`` method that adds ``prediction`` to raw rows."""


def fit_model(
    df: DataFrame,
    spec: FeatureSpec,
    settings: Settings | Estimator,
    held_out: Column | None = None,
) -> Model:
    """Fit the vocabularies and a regressor on usable rows. Empty input gives a model that scores no rows.

    Rows matching ``held_out`` are used only for the vocabularies. ``settings`` may also be any MLlib
    regressor with default column names, which is trained on individual rows with unbinned numeric features.
    """
    if isinstance(settings, Linear):
        if held_out is None:
            return fit_linear(df, spec, settings)
        return LinearModel.from_moments(
            compute_split_moments(df, spec, held_out)[0], settings
        )

    encoder = CellEncoder.fit(df, spec, None if held_out is None else ~held_out)
    if isinstance(settings, Estimator):
        encoder = encoder.without_bins()
    encode = encoder.single_rows if needs_rows(settings) else encoder.merged_cells
    return encode(df if held_out is None else df.where(~held_out), {}).fit(settings)
