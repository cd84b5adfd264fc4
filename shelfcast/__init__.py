"""Regression on tabular retail data with Apache Spark."""

from shelfcast.operators.comparison import compare_models, leaderboard
from shelfcast.operators.evaluation import regression_metrics
from shelfcast.operators.features import FeatureLayout
from shelfcast.operators.portable import to_pipeline
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.splitting import is_held_out, split_rows
from shelfcast.operators.training import fit_model
from shelfcast.presets import (
    ALL_PRESETS,
    LASSO,
    OLS,
    RIDGE,
    Boosted,
    Forest,
    Linear,
    Tree,
)
from shelfcast.sources.csv_input import CsvLayout, open_csv, scan_csv
from shelfcast.sources.csv_output import write_csv
from shelfcast.sources.models import load_model, save_model
from shelfcast.spec import FeatureSpec

__all__ = [
    "ALL_PRESETS",
    "LASSO",
    "OLS",
    "RIDGE",
    "Boosted",
    "CsvLayout",
    "FeatureLayout",
    "FeatureSpec",
    "Forest",
    "Linear",
    "Tree",
    "compare_models",
    "fit_model",
    "is_held_out",
    "leaderboard",
    "load_model",
    "open_csv",
    "regression_metrics",
    "save_model",
    "scan_csv",
    "split_rows",
    "to_pipeline",
    "usable_rows",
    "write_csv",
]
