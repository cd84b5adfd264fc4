"""Train, compare and apply retail sales models."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.csv_models import (
    compare_on_csv,
    layout_from_header,
    load_labeled,
    train_and_export,
)
from shelfcast.jobs.deployment import export_pipeline, score_with_stored_model
from shelfcast.jobs.promotion import ModelRegistry
from shelfcast.operators.comparison import leaderboard
from shelfcast.operators.projection import usable_rows
from shelfcast.operators.training import Model, fit_model
from shelfcast.plans import (
    diagnostics,
    encoding,
    ingest,
    linear_models,
    scoring,
    selection,
    streams,
    tree_models,
)
from shelfcast.presets import ALL_PRESETS, LINEAR_PRESETS, TREE_PRESETS
from shelfcast.sources import files
from shelfcast.sources.csv_input import column_name, open_csv
from shelfcast.sources.models import save_model
from shelfcast.sources.retail import CSV_SALES
from shelfcast.spec import FeatureSpec
from shelfcast.streaming.scoring import CsvFileScoring

_FAMILIES = {"linear": LINEAR_PRESETS, "trees": TREE_PRESETS, "all": ALL_PRESETS}
_PLAN_MODULES = (
    ingest,
    encoding,
    linear_models,
    tree_models,
    diagnostics,
    selection,
    scoring,
    streams,
)


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(options)
    except (FileExistsError, ValueError) as problem:
        raise SystemExit(f"shelfcast: {problem}") from problem


def get_builtin_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of ``shelfcast.plans`` by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_builtin_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of retail tables."""
    query = get_builtin_queries()[options.name]
    if options.folder and "folder" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} stores nothing and takes no --folder")
    result = query(
        _get_spark_session(),
        options.data_dir,
        **({"folder": options.folder} if options.folder else {}),
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _compare(options: argparse.Namespace) -> None:
    """Rank model presets by hold-out R-squared on labeled CSV files."""
    spark = _get_spark_session()
    presets = _FAMILIES[options.models]
    comparison = compare_on_csv(
        spark,
        options.training,
        _build_csv_feature_spec(spark, options),
        presets.values(),
    )
    leaderboard(spark, presets, comparison).show(truncate=False)


def _export(options: argparse.Namespace) -> None:
    """Train on labeled CSV files and export predictions for unlabeled ones as CSV."""
    spark = _get_spark_session()
    spec = _build_csv_feature_spec(spark, options)
    train_and_export(
        spark,
        options.training,
        options.scoring,
        options.output,
        spec,
        ALL_PRESETS[options.model],
    )


def _train(options: argparse.Namespace) -> None:
    """Train on a labeled Parquet table and store the model."""
    spark = _get_spark_session()
    spec = _build_feature_spec(options)
    files.require_absent(spark, options.model_path)
    model = fit_model(
        usable_rows(spark.read.parquet(options.training), spec),
        spec,
        ALL_PRESETS[options.model],
    )
    (export_pipeline if options.portable else save_model)(
        spark, model, options.model_path
    )


def _score(options: argparse.Namespace) -> None:
    """Score a Parquet table with a stored model, or a registry's active one, and write the predictions."""
    spark = _get_spark_session()
    model_path = ModelRegistry(spark, options.model_path).active() or options.model_path
    score_with_stored_model(
        spark.read.parquet(options.scoring), model_path, options.keep
    ).write.parquet(options.output)


def _watch(options: argparse.Namespace) -> None:
    """Train once on labeled CSV files, then score each CSV file that lands in a folder."""
    spark = _get_spark_session()
    spec = _build_csv_feature_spec(spark, options)
    layout = layout_from_header(open_csv(spark, options.training), spec)

    def train() -> Model:
        table = load_labeled(
            spark, options.training, spec, f"{options.folder}/training", layout
        )
        return fit_model(table.training_rows(), spec, ALL_PRESETS[options.model])

    job = CsvFileScoring(spark, options.folder, options.interval)
    job.start(
        open_csv(spark, options.scoring), layout.without(spec.target), train
    ).awaitTermination()


def _get_spark_session() -> SparkSession:
    """A session in which Spark removes each checkpoint once nothing refers to it any more."""
    builder = SparkSession.builder.appName("shelfcast")
    return builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()


def _build_feature_spec(options: argparse.Namespace) -> FeatureSpec:
    categories = [
        column for column in options.predictors if column in options.categories
    ]
    return FeatureSpec(options.target, tuple(options.predictors), tuple(categories))


def _build_csv_feature_spec(
    spark: SparkSession, options: argparse.Namespace
) -> FeatureSpec:
    """Files without the key field are split by the content of their records."""
    fields = map(column_name, open_csv(spark, options.training).header())
    return replace(
        _build_feature_spec(options), key=options.key if options.key in fields else None
    )


def _build_parser() -> argparse.ArgumentParser:
    roles = argparse.ArgumentParser(add_help=False)
    roles.add_argument(
        "--target",
        default=CSV_SALES.target,
        type=column_name,
        help="the column to predict",
    )
    roles.add_argument(
        "--predictors", default=CSV_SALES.predictors, nargs="+", type=column_name
    )
    roles.add_argument(
        "--categories", default=CSV_SALES.categories, nargs="*", type=column_name
    )
    roles.add_argument(
        "--key",
        default=CSV_SALES.key,
        type=column_name,
        help="the column that decides a row's side",
    )
    preset = argparse.ArgumentParser(add_help=False)
    preset.add_argument("--model", default="forest_5", choices=ALL_PRESETS)

    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *locations: str, parents: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__, parents=parents
        )
        subparser.set_defaults(command=command)
        for location in locations:
            subparser.add_argument(location)
        return subparser

    add(_list)
    query = add(_query)
    query.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    query.add_argument(
        "--folder", help="where the query keeps what it stores; reuse it to resume"
    )
    add(_compare, "training", parents=[roles]).add_argument(
        "--models", default="all", choices=_FAMILIES
    )
    add(_export, "training", "scoring", "output", parents=[roles, preset])
    train = add(_train, "training", "model_path", parents=[roles, preset])
    train.add_argument(
        "--portable",
        action="store_true",
        help="store a stock MLlib PipelineModel for other jobs",
    )
    score = add(_score, "model_path", "scoring", "output")
    score.add_argument(
        "--keep", default=[], nargs="*", help="columns to carry into the output"
    )
    watch = add(_watch, "training", "scoring", "folder", parents=[roles, preset])
    watch.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "1 minute"',
    )
    return parser
