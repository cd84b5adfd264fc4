"""Resumable hyperparameter sweep for random forests."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.cells import CellEncoder, Cells
from shelfcast.operators.comparison import evaluate_on_cells
from shelfcast.presets import Forest
from shelfcast.runtime import run_concurrently, create_local_dataframe
from shelfcast.sources import files
from shelfcast.sources.models import read_model_metadata
from shelfcast.sources.parts import PartFolder, read_parts
from shelfcast.spec import LABEL, FeatureSpec

_RESULT_SCHEMA = "num_trees int, n_train bigint, n_holdout bigint, r2 double"


def resumable_forest_sweep(
    df: DataFrame,
    spec: FeatureSpec,
    is_holdout: Column,
    forests: Sequence[Forest],
    checkpoint_dir: str,
) -> DataFrame:
    """Compute each forest's hold-out R-squared, saving each result to ``checkpoint_dir`` as it completes.

    The first run also checkpoints the training columns and their encoding. A rerun with the same
    directory does not read ``df`` and fits only the remaining forests, so its results match an
    uninterrupted run. Use a new directory for new data.
    """
    spark = df.sparkSession
    checkpoints = PartFolder(spark, checkpoint_dir)
    if pending := [
        forest
        for forest in forests
        if not checkpoints.find(_get_checkpoint_name(forest))
    ]:
        train, holdout = _load_or_create_cells(checkpoints, df, spec, is_holdout).split(
            col("held_out")
        )

        def evaluate_and_checkpoint(forest: Forest) -> None:
            score = evaluate_on_cells(train, holdout, [forest])[forest].score
            result_df = create_local_dataframe(
                spark, [(forest.num_trees, *score)], _RESULT_SCHEMA
            )
            checkpoints.write_once(
                _get_checkpoint_name(forest), result_df.write.parquet
            )

        run_concurrently(
            spark,
            evaluate_and_checkpoint,
            sorted(pending, key=lambda forest: -forest.num_trees),
        )
    return read_parts(
        spark,
        [checkpoints.find(_get_checkpoint_name(forest)) for forest in forests],
        _RESULT_SCHEMA,
    )


def _get_checkpoint_name(forest: Forest) -> str:
    return "-".join(f"{name}-{value}" for name, value in asdict(forest).items())


def _load_or_create_cells(
    checkpoints: PartFolder, df: DataFrame, spec: FeatureSpec, is_holdout: Column
) -> Cells:
    spark = checkpoints.spark

    def write_training_data(path: str) -> None:
        key_cols = [spec.key] if spec.key in df.columns else []
        df.select(
            *key_cols, *spec.predictors, LABEL, is_holdout.alias("held_out")
        ).write.parquet(f"{path}/rows")
        encoder = CellEncoder.fit(
            spark.read.parquet(f"{path}/rows"), spec, ~col("held_out")
        )
        files.write_text(spark, f"{path}/encoding.json", json.dumps(asdict(encoder)))

    data_path = checkpoints.write_once("training-data", write_training_data)
    encoder = CellEncoder(**read_model_metadata(spark, f"{data_path}/encoding.json"))
    return encoder.single_rows(
        spark.read.parquet(f"{data_path}/rows"), {"held_out": col("held_out")}
    )
