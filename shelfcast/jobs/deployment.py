"""Model selection, export and batch scoring with saved models."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from shelfcast.operators.comparison import Candidate, compare_models, leaderboard
from shelfcast.operators.features import SCORABLE
from shelfcast.operators.portable import to_pipeline
from shelfcast.operators.projection import select_scoring
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import Model, fit_model
from shelfcast.runtime import ensure_min_partitions
from shelfcast.sources import files
from shelfcast.sources.csv_output import read_csv_export, write_csv
from shelfcast.sources.models import load_model, save_model
from shelfcast.spec import PREDICTION, FeatureSpec

logger = logging.getLogger(__name__)


def score_with_stored_model(
    df: DataFrame, model_path: str, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Compute ``scorable`` and ``prediction`` for every row, using only the saved model.

    Raises ``ValueError`` before scoring if a predictor is missing or has the wrong type.
    """
    model = load_model(df.sparkSession, model_path)
    scored_df = model.score(
        ensure_min_partitions(select_scoring(df, model.layout.spec, passthrough_cols))
    )
    return scored_df.select(
        *passthrough_cols, isnotnull(PREDICTION).alias(SCORABLE), PREDICTION
    )


def export_pipeline(spark: SparkSession, model: Model, path: str) -> PipelineModel:
    """Save a model to a new directory in native MLlib format and return the reloaded ``PipelineModel``."""
    files.require_absent(spark, path)
    to_pipeline(spark, model).save(path)
    return PipelineModel.load(path)


def export_best_model(
    labeled_df: DataFrame,
    unlabeled_df: DataFrame,
    spec: FeatureSpec,
    presets: Mapping[str, Candidate],
    passthrough_cols: Sequence[str],
    output: str,
) -> DataFrame:
    """Select the preset with the best hold-out R-squared, refit it on all rows, and export its predictions.

    Writes the ``model``, plus ``leaderboard`` and ``predictions`` as CSV with headers, to the new directory
    ``output``. Every unlabeled row is exported, with a null prediction if it cannot be scored. Ties go
    to the preset listed first. Returns the predictions as read back from the export.
    """
    spark = labeled_df.sparkSession
    files.require_absent(spark, output)
    scoring_df = select_scoring(unlabeled_df, spec, passthrough_cols)
    comparison = compare_models(labeled_df, spec, is_held_out(spec), presets.values())
    best_name = next(
        name for name, settings in presets.items() if settings == comparison.best
    )
    logger.info(
        "chose %s, with hold-out R-squared %s",
        best_name,
        comparison.scores[comparison.best].r2,
    )

    model = fit_model(labeled_df, spec, comparison.best)
    write_csv(
        leaderboard(spark, presets, comparison).coalesce(1),
        f"{output}/leaderboard",
        header=True,
    )
    save_model(spark, model, f"{output}/model")
    predictions_df = model.score(scoring_df).select(
        *passthrough_cols, lit(best_name).alias("model"), PREDICTION
    )
    write_csv(predictions_df, f"{output}/predictions", header=True)
    return read_csv_export(
        spark, f"{output}/predictions", predictions_df.schema, header=True
    )
