"""CSV exports that round-trip without data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# By default, Spark trims whitespace on write, treats backslash and NUL as escapes and auto-detects line endings.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap the size of each file.
_MAX_RECORDS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write CSV to a new directory, with separate files per task. Fails if the directory exists."""
    writer = df.write.mode("errorifexists").options(**_DIALECT)
    writer.options(header=header, maxRecordsPerFile=_MAX_RECORDS_PER_FILE).csv(path)


def read_csv_export(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False
) -> DataFrame:
    """Read a ``write_csv`` export. Empty strings become null; all other values are preserved."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.options(header=header, multiLine=True, mode="FAILFAST").csv(path)
