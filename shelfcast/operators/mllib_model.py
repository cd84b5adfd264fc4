"""A fitted MLlib regressor bundled with the feature encoding it was trained on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfcast.operators.features import SCORABLE, FeatureLayout
from shelfcast.spec import PREDICTION


@dataclass(frozen=True)
class MLlibModel:
    """A model that combines vocabularies, bins and a regressor to score raw rows.

    If the training set was empty, ``regressor`` is ``None`` and all predictions are null.
    """

    layout: FeatureLayout
    regressor: Model | None

    def predict(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a DataFrame that already has a ``features`` column."""
        if self.regressor is None:
            return encoded_df.withColumn(PREDICTION, lit(None).cast("double"))
        return self.regressor.transform(encoded_df)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to a raw batch or streaming DataFrame; null for unscorable rows."""
        df = df.drop(PREDICTION)
        scored_df = self.predict(self.layout.encode(df))
        return scored_df.select(
            *df.columns, when(col(SCORABLE), col(PREDICTION)).alias(PREDICTION)
        )
