"""Batch jobs that compare models and export predictions from CSV input."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from shelfcast.operators.comparison import (
    Candidate,
    Comparison,
    compare_models,
    evaluate_linear_models,
)
from shelfcast.operators.moments import MomentTable, compute_cell_statistics
from shelfcast.operators.projection import select_prediction
from shelfcast.operators.splitting import is_held_out
from shelfcast.operators.training import Model, fit_model
from shelfcast.presets import SCORING_FOREST, Linear, Settings
from shelfcast.runtime import cached, new_work_folder
from shelfcast.sources import files
from shelfcast.sources.csv_input import CsvLayout, CsvSource, open_csv, split_records
from shelfcast.sources.csv_load import (
    REJECTION_REASONS,
    LabeledCsvTable,
    validate_records,
    rejection_reason,
)
from shelfcast.sources.csv_output import write_csv
from shelfcast.spec import LABEL, PREDICTION, FeatureSpec

logger = logging.getLogger(__name__)

SCORED_RECORDS_SCHEMA = "file_name string, record_key string, prediction double, line string, outcome string"


@dataclass(frozen=True)
class CsvComparison(Comparison):
    """A model comparison with record counts by outcome and the quarantined records."""

    record_counts: dict[str, int]
    quarantine: DataFrame


@dataclass(frozen=True)
class CsvExport:
    """Exported predictions with their record keys, plus each input's schema, counts and quarantined records."""

    predictions: DataFrame
    training_schema: str
    scoring_schema: str
    training_counts: dict[str, int]
    scoring_counts: dict[str, int]
    training_quarantine: DataFrame
    scoring_quarantine: DataFrame


def compare_on_csv(
    spark: SparkSession,
    location: str,
    spec: FeatureSpec,
    candidates: Iterable[Candidate],
    layout: CsvLayout | None = None,
) -> CsvComparison:
    """Compare models on a single hold-out split of the labeled CSV files at ``location``.

    The input is parsed once. Linear models need only aggregates, so no staging table is written for
    them; other models read a staged table of the key, target and predictors. Records with an empty
    key are excluded. If ``layout`` is omitted, it is derived from the header.
    """
    source, candidates, work_folder = (
        open_csv(spark, location),
        list(candidates),
        new_work_folder(spark, "comparison"),
    )
    layout = layout or layout_from_header(source, spec)
    has_key = isnotnull(spec.key) if spec.key else lit(True)
    if all(isinstance(candidate, Linear) for candidate in candidates):
        records = validate_records(source.lines(layout), layout, spec)
        comparison, counts = _compare_single_pass(records, spec, has_key, candidates)
        quarantine_df = records.where("reason IS NOT NULL").drop(*layout.columns)
    else:
        table = load_labeled(spark, location, spec, f"{work_folder}/training", layout)
        comparison = compare_models(
            table.training_rows().where(has_key), spec, is_held_out(spec), candidates
        )
        counts = table.totals()
        quarantine_df = table.quarantine()

    counts["n_used"] = max(
        score.n_train + score.n_holdout for score in comparison.scores.values()
    )
    counts["n_without_key"] = counts["n_loaded"] - counts["n_used"]
    counts["n_unusable"] = counts["n_records"] - counts["n_used"]
    model_summaries = [
        {
            "model": type(candidate).__name__,
            "params": comparison.describe(candidate),
            "holdout_r2": score.r2,
        }
        for candidate, score in comparison.scores.items()
    ]
    _write_run_report(
        spark, work_folder, schema=layout.schema, records=counts, models=model_summaries
    )
    return CsvComparison(comparison.trials, counts, quarantine_df)


def train_and_export(
    spark: SparkSession,
    training_location: str,
    scoring_location: str,
    output: str,
    spec: FeatureSpec,
    settings: Settings = SCORING_FOREST,
    layout: CsvLayout | None = None,
) -> CsvExport:
    """Train on all labeled CSV records, score the unlabeled ones and export only the prediction column.

    ``output`` is written as a directory of headerless CSV files and must not exist. Invalid records in
    both inputs are quarantined and counted. ``layout`` describes the training files, and the scoring
    files must match it except for the target. If omitted, each input's layout is derived from its header.
    """
    files.require_absent(spark, output)
    scoring_source = open_csv(spark, scoring_location)
    scoring_layout = (
        layout.without(spec.target)
        if layout
        else layout_from_header(scoring_source, spec)
    )

    work_folder = new_work_folder(spark, "export")
    table = load_labeled(
        spark, training_location, spec, f"{work_folder}/training", layout
    )
    model = fit_model(table.training_rows(), spec, settings)
    outcomes_df = score_lines(
        scoring_source.lines(scoring_layout), scoring_layout, model
    )
    outcomes_df.write.partitionBy("outcome").parquet(f"{work_folder}/scored")
    scored_df = spark.read.schema(SCORED_RECORDS_SCHEMA).parquet(
        f"{work_folder}/scored"
    )
    write_csv(select_prediction(scored_df), output)

    counts = sorted(scored_df.groupBy("outcome").count().collect())
    export = CsvExport(
        predictions=select_prediction(scored_df, ["record_key"]),
        training_schema=table.layout.schema,
        scoring_schema=scoring_layout.schema,
        training_counts=table.totals(),
        scoring_counts={f"n_{outcome}": count for outcome, count in counts},
        training_quarantine=table.quarantine(),
        scoring_quarantine=get_rejected_records(scored_df),
    )
    _write_run_report(
        spark,
        work_folder,
        training={"schema": export.training_schema, "records": export.training_counts},
        scoring={"schema": export.scoring_schema, "records": export.scoring_counts},
    )
    return export


def score_lines(lines: DataFrame, layout: CsvLayout, model: Model) -> DataFrame:
    """Score a batch or stream of CSV lines, returning one ``SCORED_RECORDS_SCHEMA`` row per record.

    ``outcome`` is ``scored`` or a rejection reason. Rejected records have their raw ``line`` and no prediction.
    """
    spec = model.layout.spec
    key = (
        layout.text(spec.key)
        if spec.key in layout.columns
        else lit(None).cast("string")
    )
    records = split_records(lines, layout).select(
        "file_name",
        "line",
        key.alias("record_key"),
        rejection_reason(layout, spec.numbers, spec.categories).alias("reason"),
        *map(layout.value, spec.predictors),
    )
    is_unscored = isnull(PREDICTION)
    return model.score(records).select(
        "file_name",
        "record_key",
        PREDICTION,
        when(is_unscored, col("line")).alias("line"),
        when(is_unscored, coalesce("reason", lit("unseen")))
        .otherwise("scored")
        .alias("outcome"),
    )


def get_rejected_records(scored_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line`` and ``reason`` for the records that ``score_lines`` could not score."""
    return scored_df.where("outcome != 'scored'").selectExpr(
        "file_name", "line", "outcome AS reason"
    )


def layout_from_header(source: CsvSource, spec: FeatureSpec) -> CsvLayout:
    """Build a layout from the CSV header, with types from ``spec``. Unlike schema inference, this reads one line."""
    layout = CsvLayout(
        source.header(), dict.fromkeys((spec.target, *spec.numbers), "double")
    )
    if missing_cols := [
        column for column in spec.predictors if column not in layout.columns
    ]:
        raise ValueError(f"the header of {source.path} lacks {', '.join(missing_cols)}")
    return layout


def load_labeled(
    spark: SparkSession,
    location: str,
    spec: FeatureSpec,
    path: str,
    layout: CsvLayout | None = None,
) -> LabeledCsvTable:
    """Load the key, target and predictors from CSV into a table, skipping files that are already loaded."""
    source = open_csv(spark, location)
    columns = tuple(
        dict.fromkeys(filter(None, (spec.key, spec.target, *spec.predictors)))
    )
    table = LabeledCsvTable(
        spark, path, layout or layout_from_header(source, spec), spec, columns
    )
    table.load(source)
    return table


def _compare_single_pass(
    records: DataFrame, spec: FeatureSpec, has_key: Column, candidates: Sequence[Linear]
) -> tuple[Comparison, dict[str, int]]:
    """Compute model scores and record counts in one aggregation, using each record's outcome as a grouping key."""
    outcome = coalesce(
        "reason",
        when(~has_key, "without_key")
        .when(is_held_out(spec), "holdout")
        .otherwise("train"),
    )
    is_used = col("outcome").isin("train", "holdout")
    source_cols = {LABEL: spec.target, **{column: column for column in spec.predictors}}
    masked_cols = {
        name: when(is_used, col(column)) for name, column in source_cols.items()
    }
    masked_df = records.withColumn("outcome", outcome).withColumns(masked_cols)
    with cached(
        compute_cell_statistics(masked_df, spec, {"outcome": col("outcome")})
    ) as cell_stats_df:
        totals = dict(cell_stats_df.groupBy("outcome").sum("n").collect())
        moments = MomentTable(cell_stats_df.where(is_used), spec, ["outcome"])
    rejected = {f"n_{reason}": totals.get(reason, 0) for reason in REJECTION_REASONS}
    counts = {
        "n_records": sum(totals.values()),
        **rejected,
        "n_loaded": sum(totals.values()) - sum(rejected.values()),
    }
    return (
        Comparison(
            evaluate_linear_models(
                *moments.split(moments["outcome"] == "holdout"), candidates
            )
        ),
        counts,
    )


def _write_run_report(spark: SparkSession, work_folder: str, **facts) -> None:
    """Log the run report and save it as ``report.json`` alongside any quarantined records."""
    report_json = json.dumps(facts, indent=2)
    files.write_text(spark, f"{work_folder}/report.json", report_json)
    logger.info(
        "this report and any stored records are in %s\n%s", work_folder, report_json
    )
