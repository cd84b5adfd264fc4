"""CSV record validation and exactly-once loading of labeled records into a typed table."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when, zeroifnull

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.statistics import alias_expressions
from shelfcast.operators.projection import usable_rows
from shelfcast.sources import files
from shelfcast.sources.csv_input import (
    FILE_COLUMNS,
    CsvLayout,
    CsvSource,
    split_records,
)
from shelfcast.sources.parts import PartSequence, read_parts
from shelfcast.spec import FeatureSpec

REJECTION_REASONS = ("malformed", "missing", "not_numeric")

_COUNT_COLUMNS = (
    "n_records",
    *(f"n_{reason}" for reason in REJECTION_REASONS),
    "n_loaded",
)
_FILE_SCHEMA = "file_path string, file_name string"
_LEDGER_SCHEMA = f"{_FILE_SCHEMA}, " + ", ".join(
    f"{column} bigint" for column in _COUNT_COLUMNS
)

FILES_PER_LOAD = 10_000
"""Maximum number of new files per incremental load into an existing table."""


def rejection_reason(
    layout: CsvLayout, numeric_columns: Sequence[str], string_columns: Sequence[str]
) -> Column:
    """Return the first of ``REJECTION_REASONS`` that applies to a ``split_records`` row, or null if it is valid.

    A record is ``malformed`` if its field count is incorrect, ``missing`` if any given column is
    empty, and ``not_numeric`` if any of ``numeric_columns`` is not a finite number.
    """
    missing_checks = [
        layout.text(column).isNull() for column in (*numeric_columns, *string_columns)
    ]
    not_numeric_checks = [
        ~is_finite(layout.value(column)).eqNullSafe(True) for column in numeric_columns
    ]
    return (
        when(col("malformed"), "malformed")
        .when(reduce(operator.or_, missing_checks), "missing")
        .when(reduce(operator.or_, not_numeric_checks, lit(False)), "not_numeric")
    )


def validate_records(
    lines: DataFrame, layout: CsvLayout, spec: FeatureSpec
) -> DataFrame:
    """Return all labeled records with source file and typed columns, setting ``line`` and ``reason`` if invalid."""
    reason = rejection_reason(layout, (spec.target, *spec.numbers), spec.categories)
    records_df = split_records(lines, layout).withColumn("reason", reason)
    rejected_line = when(isnotnull("reason"), col("line")).alias("line")
    return records_df.select(*FILE_COLUMNS, *layout.values(), rejected_line, "reason")


@dataclass(frozen=True)
class LabeledCsvTable:
    """A typed table of labeled records, with a quarantine for invalid records and a ledger of loaded files.

    Each load commits all three atomically, so they stay consistent. Files are identified by full
    path and loaded exactly once, even across reruns and restarts. The table stores the given
    ``columns``, or all columns by default.
    """

    spark: SparkSession
    path: str
    layout: CsvLayout
    spec: FeatureSpec
    columns: tuple[str, ...] = ()

    def load(self, source: CsvSource) -> None:
        """Load the files in ``source`` that are not yet in the ledger."""
        files_df = source.files()
        if not self._loads.latest():
            self._add_load(source.lines(self.layout), files_df)
            return
        while (
            new_files := files_df.dropna()
            .join(self.ledger(), "file_path", "left_anti")
            .take(FILES_PER_LOAD)
        ):
            paths = [file.file_path for file in new_files]
            self._add_load(
                source.lines(self.layout, only=paths),
                files_df.where(col("file_path").isin(paths)),
            )

    def records(self) -> DataFrame:
        """Return the valid records with their source file and typed columns."""
        return self._read(
            "records/outcome=loaded",
            f"{_FILE_SCHEMA}, {self.layout.schema_of(self._kept)}",
        )

    def training_rows(self) -> DataFrame:
        """Return the valid records prepared for model training."""
        return usable_rows(self.records(), self.spec)

    def quarantine(self) -> DataFrame:
        """Return the rejected records with their source file, raw ``line`` and rejection ``reason``."""
        return self._read(
            "records/outcome=quarantined", f"{_FILE_SCHEMA}, line string, reason string"
        )

    def ledger(self) -> DataFrame:
        """Return record counts per loaded file: total, quarantined by reason, and loaded."""
        return self._read("ledger", _LEDGER_SCHEMA)

    def totals(self) -> dict[str, int]:
        """Return the ledger counts summed over all files."""
        return (
            self.ledger()
            .agg(
                *(zeroifnull(F.sum(column)).alias(column) for column in _COUNT_COLUMNS)
            )
            .first()
            .asDict()
        )

    @property
    def _kept(self) -> Sequence[str]:
        return self.columns or self.layout.columns

    @property
    def _loads(self) -> PartSequence:
        return PartSequence(self.spark, self.path)

    def _read(self, subdir: str, schema: str) -> DataFrame:
        paths = [f"{load_path}/{subdir}" for load_path in self._loads.paths()]
        return read_parts(
            self.spark,
            [path for path in paths if files.exists(self.spark, path)],
            schema,
        )

    def _add_load(self, lines: DataFrame, files_df: DataFrame) -> None:
        """Commit one load, writing valid and rejected records in a single pass over the input."""
        outcome = (
            when(isnull("reason"), "loaded").otherwise("quarantined").alias("outcome")
        )
        validated_df = validate_records(lines, self.layout, self.spec)
        records_df = validated_df.select(
            *FILE_COLUMNS, *self._kept, "line", "reason", outcome
        )

        def write_load(path: str) -> None:
            records_df.write.partitionBy("outcome").parquet(f"{path}/records")
            written_df = read_parts(
                self.spark,
                [f"{path}/records"],
                f"{_FILE_SCHEMA}, reason string, outcome string",
            )
            _count_by_file(written_df, files_df).write.parquet(f"{path}/ledger")

        self._loads.append(write_load)


def _count_by_file(written_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Aggregate the written records into ledger entries, with zero counts for files that have no records."""
    count_exprs = alias_expressions(
        n_records="count(outcome)",
        **{
            f"n_{reason}": f"count_if(reason = '{reason}')"
            for reason in REJECTION_REASONS
        },
        n_loaded="count_if(outcome = 'loaded')",
    )
    return (
        written_df.unionByName(files_df, allowMissingColumns=True)
        .groupBy(*FILE_COLUMNS)
        .agg(*count_exprs)
    )
