"""Reading, casting and type inference for CSV files with a header and one record per line.

Files are read as text and each line is parsed independently. A line truncated inside a quoted
field therefore cannot corrupt other records, large files stay splittable, and the raw text of an
invalid record is available for quarantine.
"""

from __future__ import annotations

import csv
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_count,
    when,
)

from shelfcast.functions.nested import array_literal
from shelfcast.functions.numeric import TEXT_TYPES, narrowest_type_index, parse_text
from shelfcast.runtime import (
    create_local_dataframe,
    ensure_min_partitions,
    distribute_library,
)
from shelfcast.sources.tables import create_file_stream_reader, stream_parquet

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "unparsed",
}

FILE_COLUMNS = ("file_path", "file_name")
"""Source file columns: the path, which uniquely identifies the file, and its name."""

_METADATA_COLUMNS = (*FILE_COLUMNS, "line", "malformed", "reason", "outcome")
# Spark reports URI-encoded file names. A plus sign is literal there, so escape it before decoding.
_FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B')) AS file_name"
)


def column_name(header_field: str) -> str:
    """Normalize a header field to a lowercase column name, replacing punctuation and spaces with underscores."""
    return re.sub(r"\W", "_", header_field.lower()) or "unnamed"


@dataclass(frozen=True)
class CsvLayout:
    """The header of a CSV export and the types of its non-string columns, keyed by ``column_name``."""

    header: tuple[str, ...]
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [column_name(name) for name in self.header]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return self.schema_of(self.columns)

    def schema_of(self, columns: Sequence[str]) -> str:
        """Return the schema of the given columns as a DDL string."""
        return ", ".join(
            f"`{column}` {self.types.get(column, 'string')}" for column in columns
        )

    def with_types(self, **types: str) -> CsvLayout:
        """Return a copy of the layout with the given column types overridden."""
        return replace(self, types={**self.types, **types})

    def without(self, column: str) -> CsvLayout:
        """Return a copy of the layout without the given column, such as the target."""
        return replace(
            self,
            header=tuple(name for name in self.header if column_name(name) != column),
        )

    def check_header(self, line: str, file_path: str) -> None:
        """Raise ``ValueError`` unless the header line matches these columns in order, ignoring case and quoting."""
        if list(map(column_name, _parse_fields(line))) != self.columns:
            raise ValueError(
                f"expected the CSV header {','.join(self.header)} but {file_path} has {line[:1000]}"
            )

    def text(self, column: str) -> Column:
        """Return a ``split_records`` field as a raw string, or null if it is empty."""
        if column not in self.columns:
            raise ValueError(
                f"the CSV header {','.join(self.header)} has no field {column}"
            )
        return col(_field_name(self.columns.index(column)))

    def value(self, column: str) -> Column:
        """Return a ``split_records`` field cast to its type, or null if the cast fails or the line is malformed."""
        typed_value = parse_text(self.text(column), self.types.get(column, "string"))
        return when(~col("malformed"), typed_value).alias(column)

    def values(self) -> list[Column]:
        """Return the ``value`` expression for every column."""
        name_counts = Counter([*self.columns, *_METADATA_COLUMNS])
        if conflicts := [name for name, count in name_counts.items() if count > 1]:
            raise ValueError(
                f"CSV fields whose names are repeated or reserved: {', '.join(conflicts)}"
            )
        return [self.value(column) for column in self.columns]


@dataclass(frozen=True)
class CsvFiles:
    """A CSV source backed by a file, directory or glob pattern."""

    spark: SparkSession
    path: str

    def header(self) -> tuple[str, ...]:
        first_splits_df = self.spark.read.text(self.path).where(
            "_metadata.file_block_start = 0"
        )
        return _parse_first_line(first_splits_df)

    def lines(
        self,
        layout: CsvLayout,
        streaming: bool = False,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return each line with its source file and an ``is_header`` flag; ``only`` restricts the paths read.

        A header that does not match the layout fails the job, since the file's columns could be out of order.
        """
        distribute_library(self.spark)
        raw_df = (
            create_file_stream_reader(self.spark) if streaming else self.spark.read
        ).text(self.path)
        lines_df = _filter_by_paths(
            raw_df.selectExpr(
                "_metadata.file_path", "_metadata.file_block_start", "value AS line"
            ),
            only,
        )
        flagged_df = lines_df.mapInArrow(
            partial(_mark_headers, layout),
            "file_path string, line string, is_header boolean",
        )
        return ensure_min_partitions(flagged_df).selectExpr("*", _FILE_NAME_EXPR)

    def files(self) -> DataFrame:
        """Return the path and name of each non-empty file from Spark's file listing, without reading contents."""
        files_df = (
            self.spark.read.format("binaryFile")
            .load(self.path)
            .select("_metadata.file_path")
        )
        return files_df.selectExpr("*", _FILE_NAME_EXPR)


@dataclass(frozen=True)
class CsvLineTable:
    """A CSV source archived in a Parquet table with columns ``file_name``, ``line_no`` and ``line``."""

    spark: SparkSession
    path: str

    def header(self) -> tuple[str, ...]:
        return _parse_first_line(
            self.spark.read.parquet(self.path).where("line_no = 1").select("line")
        )

    def lines(
        self,
        layout: CsvLayout,
        streaming: bool = False,
        only: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return each line with its source file and an ``is_header`` flag; ``only`` restricts the files read."""
        raw_df = (
            stream_parquet(self.spark, self.path)
            if streaming
            else self.spark.read.parquet(self.path)
        )
        lines_df = raw_df.selectExpr(
            "file_name AS file_path", "file_name", "line", "line_no <= 1 AS is_header"
        )
        return ensure_min_partitions(_filter_by_paths(lines_df, only))

    def files(self) -> DataFrame:
        """Return the distinct files, using each file name as its path."""
        return (
            self.spark.read.parquet(self.path)
            .selectExpr("file_name AS file_path", "file_name")
            .distinct()
        )


CsvSource = CsvFiles | CsvLineTable


def open_csv(spark: SparkSession, path: str) -> CsvSource:
    """Return the CSV source at ``path``, treating a path that ends in ``.parquet`` as a ``CsvLineTable``."""
    path = str(path).rstrip("/")
    return (CsvLineTable if path.endswith(".parquet") else CsvFiles)(spark, path)


def split_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line into fields, skipping headers and blank lines.

    The result includes ``FILE_COLUMNS``, ``line`` and ``malformed``, which flags an incorrect field
    count. Access the fields with ``layout.text`` and ``layout.value``.
    """
    field_names = [_field_name(position) for position in range(len(layout.header))]
    schema = ", ".join(f"{name} string" for name in (*field_names, "unparsed"))
    records_df = lines_df.where("NOT is_header AND trim(line) != ''")
    # Use a generator so that Catalyst does not re-evaluate from_csv in every filter on a field.
    parse_expr = inline(
        array(from_csv(_close_trailing_quote(col("line")), schema, _DIALECT))
    )
    parsed_df = records_df.select(*FILE_COLUMNS, "line", parse_expr)
    return parsed_df.selectExpr(
        *FILE_COLUMNS, "line", "unparsed IS NOT NULL AS malformed", *field_names
    )


def scan_csv(source: CsvSource, layout: CsvLayout | None = None) -> DataFrame:
    """Read typed rows with their ``file_name`` and a ``malformed`` flag.

    If ``layout`` is omitted, types are inferred first, which requires an extra pass over the files.
    """
    layout = layout or infer_layout(source)
    return split_records(source.lines(layout), layout).select(
        "file_name", *layout.values(), "malformed"
    )


def infer_types(source: CsvSource) -> DataFrame:
    """Return the narrowest type that fits all values of each column, along with its non-null count.

    Scans every well-formed record instead of sampling, because a single value can widen a column's type.
    """
    layout = CsvLayout(source.header())
    if not layout.header:
        return create_local_dataframe(
            source.spark,
            [],
            "position int, column_name string, data_type string, n_values bigint",
        )
    records_df = split_records(source.lines(layout), layout).where("NOT malformed")
    fields = array(*map(_field_name, range(len(layout.header))))
    values_df = records_df.select(posexplode(fields).alias("position", "text"))
    positions_df = create_local_dataframe(
        source.spark, zip(range(len(layout.header))), "position int"
    )
    type_index = coalesce(
        F.max(narrowest_type_index(col("text"))), lit(TEXT_TYPES.index("string"))
    )
    types_df = (
        values_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            array_literal(TEXT_TYPES, "string")[type_index].alias("data_type"),
            F.count("text").alias("n_values"),
        )
    )
    header_name = array_literal(layout.header, "string")[col("position")]
    return types_df.select(
        "position", header_name.alias("column_name"), "data_type", "n_values"
    )


def infer_layout(source: CsvSource) -> CsvLayout:
    """Build a layout from the result of ``infer_types``."""
    type_rows = sorted(infer_types(source).collect())
    return CsvLayout(
        tuple(row.column_name for row in type_rows),
        {column_name(row.column_name): row.data_type for row in type_rows},
    )


def _close_trailing_quote(line: Column) -> Column:
    """Close an opening quote at the end of a line, which Spark's parser would otherwise keep as a literal."""
    ends_with_open_quote = line.endswith(',"') & (regexp_count(line, lit('"')) % 2 == 1)
    return when(ends_with_open_quote, concat(line, lit('"'))).otherwise(line)


def _field_name(position: int) -> str:
    return f"field_{position}"


def _filter_by_paths(lines_df: DataFrame, paths: Sequence[str] | None) -> DataFrame:
    """Filter to ``paths``, if given. A literal predicate lets Spark prune other files and avoids a shuffle."""
    return (
        lines_df
        if paths is None
        else lines_df.where(col("file_path").isin(list(paths)))
    )


def _mark_headers(
    layout: CsvLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Flag and validate each file's header. Spark has no line numbers, but a task reads each split in order."""
    last_split = None
    for batch in batches:
        paths, offsets, lines = batch.columns
        split_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        is_split_start = np.append(
            (paths[0].as_py(), offsets[0].as_py()) != last_split, split_changed
        )
        is_header = is_split_start & (offsets.to_numpy() == 0)
        for row_index in np.flatnonzero(is_header):
            layout.check_header(lines[row_index].as_py(), paths[row_index].as_py())
        last_split = paths[-1].as_py(), offsets[-1].as_py()
        yield pa.record_batch(
            {"file_path": paths, "line": lines, "is_header": is_header}
        )


def _parse_fields(line: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([line]), ()))


def _parse_first_line(lines_df: DataFrame) -> tuple[str, ...]:
    first_row = lines_df.first()
    return _parse_fields(first_row[0]) if first_row else ()
