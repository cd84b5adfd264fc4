"""Model persistence: each model is stored in one directory with its vocabularies and bins."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import regression
from pyspark.sql import SparkSession

from shelfcast.operators.features import FeatureLayout
from shelfcast.operators.linear import LinearModel
from shelfcast.operators.mllib_model import MLlibModel
from shelfcast.operators.training import Model
from shelfcast.sources import files
from shelfcast.spec import FeatureSpec


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new directory. Fails if the directory exists.

    ``model.json`` is written last, so a partially written model cannot be loaded.
    """
    files.require_absent(spark, path)
    if isinstance(model, LinearModel):
        metadata = asdict(model)
    else:
        metadata = {
            "layout": asdict(model.layout),
            "regressor": model.regressor and type(model.regressor).__name__,
        }
        if model.regressor:
            model.regressor.save(f"{path}/regressor")
    files.write_text(spark, f"{path}/model.json", json.dumps(metadata))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model. It produces identical predictions and requires no training data."""
    metadata = read_model_metadata(spark, f"{path}/model.json")
    if "regressor" not in metadata:
        return LinearModel(**metadata)
    class_name = metadata["regressor"]
    return MLlibModel(
        metadata["layout"],
        class_name and getattr(regression, class_name).load(f"{path}/regressor"),
    )


def read_model_metadata(spark: SparkSession, path: str) -> dict:
    """Read a dataclass's fields from JSON, deserializing ``layout`` into a ``FeatureLayout``."""
    metadata = json.loads(files.read_text(spark, path), object_hook=_lists_to_tuples)
    layout = metadata["layout"]
    return metadata | {
        "layout": FeatureLayout(
            FeatureSpec(**layout["spec"]), layout["levels"], layout["edges"]
        )
    }


def _lists_to_tuples(values: dict) -> dict:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }
