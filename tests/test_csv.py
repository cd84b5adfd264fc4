"""Tests for reading, loading, scoring and writing CSV files. All records, including corrupt ones, are synthetic."""

import csv
import itertools
import math
import os
import re
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from shelfcast.functions.numeric import parse_text
from shelfcast.jobs import csv_models
from shelfcast.jobs.csv_models import (
    compare_on_csv,
    load_labeled,
    score_lines,
    train_and_export,
)
from shelfcast.operators.training import fit_model
from shelfcast.plans import ingest
from shelfcast.presets import OLS, SCORING_FOREST
from shelfcast.runtime import create_local_dataframe
from shelfcast.sources import csv_load, files
from shelfcast.sources.csv_input import CsvLayout, infer_layout, open_csv, scan_csv
from shelfcast.sources.csv_load import LabeledCsvTable
from shelfcast.sources.csv_output import read_csv_export, write_csv
from shelfcast.sources.retail import (
    CSV_SALES,
    SCORING_CSV,
    TRAINING_CSV,
    TYPED_TRAINING_CSV,
)
from shelfcast.spec import FeatureSpec
from shelfcast.streaming.scoring import CsvFileScoring
from tests import made_up
from tests.checks import assert_rows_equal, delete_last_commit

TABLES = made_up.make_edge_case_tables()


def make_csv_source(spark, directory: Path, **file_contents: str):
    directory.mkdir(exist_ok=True)
    for name, text in file_contents.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return open_csv(spark, directory)


def get_lines_for_files(table_name: str, *file_names: str) -> list[dict]:
    return [line for line in TABLES[table_name] if line["file_name"] in file_names]


def test_parse_text_accepts_only_decimal_literals(spark):
    expected = [
        ("12", 12, 12, 12.0),
        ("+007", 7, 7, 7.0),
        ("-2147483648", -(2**31), -(2**31), -(2.0**31)),
        ("2147483648", None, 2**31, 2.0**31),
        ("9223372036854775808", None, None, 2.0**63),
        ("3.0", None, None, 3.0),
        ("5.", None, None, 5.0),
        ("-.5", None, None, -0.5),
        ("7.1E-02", None, None, 0.071),
        ("1e999", None, None, math.inf),
        *(
            (text, None, None, None)
            for text in (
                " 1",
                "1 ",
                "1\n",
                "NaN",
                "Infinity",
                "1d",
                "0x1",
                ".",
                "1e",
                "٣",
                "",
            )
        ),
    ]
    text_df = create_local_dataframe(
        spark, [row[:1] for row in expected], "text string"
    )
    parsed_cols = [
        parse_text(col("text"), dtype).alias(dtype)
        for dtype in ("int", "bigint", "double")
    ]
    assert_rows_equal(text_df.select("text", *parsed_cols), expected, tolerance=0)


def test_parse_text_matches_regex_for_all_short_numeric_strings(spark):
    texts = [
        "".join(chars)
        for length in range(1, 6)
        for chars in itertools.product("07+-.e", repeat=length)
    ]
    parsed_cols = [
        parse_text(col("text"), dtype).alias(dtype) for dtype in ("int", "double")
    ]
    expected = [
        (
            text,
            int(text) if re.fullmatch(r"[+-]?\d+", text) else None,
            (
                float(text)
                if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text)
                else None
            ),
        )
        for text in texts
    ]
    assert_rows_equal(
        create_local_dataframe(spark, zip(texts), "text string").select(
            "text", *parsed_cols
        ),
        expected,
        tolerance=0,
    )


def test_truncated_lines_match_python_csv_reader(spark, tmp_path):
    fields = ["", " ", "a\\", '","', '""""', '"a""b"', '" "","" "']
    full_lines = [",".join(record) for record in itertools.product(fields, repeat=3)]
    lines = sorted(
        {
            line[:end]
            for line in full_lines
            for end in range(len(line) + 1)
            if line[:end].strip()
        }
    )
    scanned_df = scan_csv(
        make_csv_source(spark, tmp_path, data="\n".join(["A,B,C", *lines])),
        CsvLayout(("A", "B", "C")),
    )
    records = [next(csv.reader([line])) for line in lines]
    valid_rows = [
        (*(field or None for field in record), False)
        for record in records
        if len(record) == 3
    ]
    assert_rows_equal(
        scanned_df.drop("file_name"),
        valid_rows + [(None, None, None, True)] * (len(records) - len(valid_rows)),
    )


def test_quoting_rules_and_malformed_lines(spark, tmp_path):
    text = '\ufeffA,B\r\n" x, ""y"" ",back\\\r\n\r\n   \r\n#kept,""\r\n'
    text += '1,"open, to the end\r\n"open,2\r\n1,2,\r\n\t\r\n,'
    scanned_df = scan_csv(
        make_csv_source(spark, tmp_path, data=text), CsvLayout(("A", "B"))
    )
    valid_rows = [
        (' x, "y" ', "back\\"),
        ("#kept", None),
        ("1", "open, to the end"),
        (None, None),
    ]
    assert_rows_equal(
        scanned_df.drop("file_name"),
        [(*fields, False) for fields in valid_rows] + [(None, None, True)] * 3,
    )


def test_schema_inference_widens_type_for_single_value_in_any_file(spark, tmp_path):
    header = "Small,Large,Real,Code,Empty\n"
    source = make_csv_source(
        spark,
        tmp_path,
        a=header + "1,1,1,1,\nx,x\n",
        b=header + "2,3000000000,1e3,T1,\n",
        c=header,
    )
    assert (
        infer_layout(source).schema
        == "`small` int, `large` bigint, `real` double, `code` string, `empty` string"
    )
    assert scan_csv(source).where("NOT malformed").count() == 2


def test_file_scan_matches_lines_table_scan(spark, odd_dir, tmp_path):
    source = open_csv(
        spark, made_up.write_csv_files(tmp_path, TABLES["train_csv_lines"])
    )
    assert_rows_equal(
        scan_csv(source, TYPED_TRAINING_CSV), ingest.csv_scan(spark, odd_dir).collect()
    )


@pytest.mark.parametrize("header", ['Id,"Price, net"', '"Id","Price, net"'])
def test_quoted_header_is_not_read_as_data(spark, tmp_path, header):
    scanned_df = scan_csv(make_csv_source(spark, tmp_path, data=f"{header}\n1,2.5\n"))
    assert_rows_equal(scanned_df.select("id", "price__net"), [(1, 2.5)])


def test_headers_may_differ_in_case_and_quoting(spark, tmp_path):
    source = make_csv_source(
        spark, tmp_path, a='"Price",Sales\n1,2\n', b="PRICE,sales\n3,4\n", empty=""
    )
    assert_rows_equal(scan_csv(source).select("price", "sales"), [(1, 2), (3, 4)])


def test_header_is_skipped_once_per_file_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    source = make_csv_source(
        session, tmp_path, a="A,B\n" * 1000, b="A,B\n" * 8, c="A,B\n"
    )
    assert_rows_equal(
        scan_csv(source).groupBy("file_name").count(), [("a.csv", 999), ("b.csv", 7)]
    )


def test_rejects_duplicate_or_reserved_column_names(spark, tmp_path):
    with pytest.raises(ValueError, match="repeated or reserved: a_b, line"):
        scan_csv(make_csv_source(spark, tmp_path, data="A b,a.b,Line\n1,2,3\n"))


@pytest.mark.parametrize(
    "header", ["Sales,Price", 'sales,"price"', "Sales,Cost", "Price", "3,4"]
)
def test_rejects_file_with_mismatched_header(spark, tmp_path, header):
    source = make_csv_source(
        spark, tmp_path, good="Price,Sales\n1,2\n", swapped=f"{header}\n2,1\n"
    )
    with pytest.raises(Exception, match="expected the CSV header Price,Sales"):
        scan_csv(source, CsvLayout(("Price", "Sales"))).collect()


@pytest.mark.parametrize(
    "files_per_load", [csv_load.FILES_PER_LOAD, 2], ids=["at once", "in steps"]
)
def test_incremental_load_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch, files_per_load
):
    monkeypatch.setattr(csv_load, "FILES_PER_LOAD", files_per_load)
    source = open_csv(
        spark,
        made_up.write_csv_files(
            tmp_path / "in", get_lines_for_files("train_csv_lines", "train_a.csv")
        ),
    )
    table = LabeledCsvTable(spark, f"{tmp_path}/table", TYPED_TRAINING_CSV, CSV_SALES)
    table.load(source)
    initial_totals = table.totals()

    made_up.write_csv_files(tmp_path / "in", TABLES["train_csv_lines"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "write_text", lambda *_: 1 / 0)
        table.load(source)
    assert table.totals() == initial_totals

    table.load(source)
    table.load(source)
    ledger = ingest.csv_validated_load(spark, odd_dir).collect()
    assert_rows_equal(table.ledger().drop("file_path"), ledger)
    loaded_counts = [
        (entry.file_name, entry.n_loaded) for entry in ledger if entry.n_records
    ]
    assert_rows_equal(table.records().groupBy("file_name").count(), loaded_counts)
    rejected_counts = [
        (entry.file_name, reason, entry[f"n_{reason}"])
        for entry in ledger
        for reason in csv_load.REJECTION_REASONS
    ]
    assert_rows_equal(
        table.quarantine().groupBy("file_name", "reason").count(),
        [row for row in rejected_counts if row[2]],
    )
    assert {row.line for row in table.quarantine().collect()} <= {
        line["line"] for line in TABLES["train_csv_lines"]
    }


def test_loads_same_named_files_from_different_directories(spark, tmp_path):
    spec = FeatureSpec("sales", ("price",))
    for day, text in (
        ("day 1", "Price,Note,Sales\n1,x,2\n"),
        ("day 2", "Price,Note,Sales\n3,x,4\n5,x,6\n"),
    ) * 2:
        make_csv_source(spark, tmp_path / day, export=text)
        table = load_labeled(spark, f"{tmp_path}/day*", spec, f"{tmp_path}/table")
    assert_rows_equal(
        table.records().drop("file_path"),
        [("export.csv", price + 1.0, price) for price in (1, 3, 5)],
    )
    assert_rows_equal(table.ledger().select("n_loaded"), [(1,), (2,)])


def test_linear_comparison_writes_only_report(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_models, "new_work_folder", lambda *_: str(tmp_path))
    comparison = compare_on_csv(
        spark, f"{odd_dir}/train_csv_lines.parquet", CSV_SALES, [OLS], TRAINING_CSV
    )
    assert [path.name for path in tmp_path.glob("[!.]*")] == ["report.json"]
    table = load_labeled(
        spark,
        f"{odd_dir}/train_csv_lines.parquet",
        CSV_SALES,
        f"{tmp_path}/table",
        TRAINING_CSV,
    )
    assert (
        comparison.record_counts.items() >= table.totals().items()
        and comparison.record_counts["n_without_key"]
    )
    assert_rows_equal(comparison.quarantine, table.quarantine().collect())


def test_landing_files_are_scored_exactly_once_by_same_model(spark, tmp_path):
    training_dir = made_up.write_csv_files(
        tmp_path / "training", TABLES["train_csv_lines"]
    )
    train_df = load_labeled(
        spark, training_dir, CSV_SALES, f"{tmp_path}/table"
    ).training_rows()
    model = fit_model(train_df, CSV_SALES, SCORING_FOREST)
    train_only_once = iter([model]).__next__
    job = CsvFileScoring(spark, f"{tmp_path}/job")
    landing = open_csv(spark, tmp_path / "landing")
    for new_files in (
        ["score_a.csv", "score_header_only.csv"],
        ["score_b +1%.csv"],
        [],
        ["score_c.csv"],
    ):
        made_up.write_csv_files(
            tmp_path / "landing", get_lines_for_files("score_csv_lines", *new_files)
        )
        if "score_c.csv" in new_files:
            os.utime(tmp_path / "landing" / "score_c.csv", (0, 0))
        if not new_files:
            delete_last_commit(tmp_path / "job")
        job.start(landing, SCORING_CSV, train_only_once).awaitTermination()

    batch_rows = score_lines(landing.lines(SCORING_CSV), SCORING_CSV, model).collect()
    assert_rows_equal(
        job.predictions(),
        [row[:3] for row in batch_rows if row.outcome == "scored"],
        tolerance=0,
    )
    assert_rows_equal(
        job.quarantine(),
        [(row.file_name, row.line, row.outcome) for row in batch_rows if row.line],
    )
    assert {row.outcome for row in batch_rows} == {
        "scored",
        "malformed",
        "missing",
        "not_numeric",
        "unseen",
    }


def test_columns_resolve_by_name_and_record_counts_reconcile(spark, tmp_path):
    spec = FeatureSpec("sales", ("price", "shop_id"), ("shop_id",))
    valid_lines = "".join(
        f"{2 * price + 5},ignored,{'ab'[price % 2]},{price}\n" for price in range(40)
    )
    invalid_lines = "1,2\n,x,a,1\n1,x,a,n/a\n"
    training_source = make_csv_source(
        spark,
        tmp_path / "train",
        data="Sales,,Shop.Id,Price\n" + valid_lines + invalid_lines,
    )
    scoring_source = make_csv_source(
        spark, tmp_path / "score", data="PRICE,Shop id\n100,a\n100,z\n,a\n"
    )

    comparison = compare_on_csv(spark, training_source.path, spec, [OLS])
    rejected_counts = {
        "n_malformed": 1,
        "n_missing": 1,
        "n_not_numeric": 1,
        "n_without_key": 0,
    }
    assert comparison.scores[OLS].r2 == pytest.approx(1)
    totals = {"n_records": 43, "n_loaded": 40, "n_used": 40, "n_unusable": 3}
    assert comparison.record_counts == totals | rejected_counts

    export = train_and_export(
        spark, training_source.path, scoring_source.path, f"{tmp_path}/out", spec, OLS
    )
    assert_rows_equal(export.predictions, [(None, 205.0)])
    assert export.scoring_schema == "`price` double, `shop_id` string"
    assert export.scoring_counts == {"n_scored": 1, "n_unseen": 1, "n_missing": 1}
    assert (
        export.training_quarantine.count() == 3
        and export.scoring_quarantine.count() == 2
    )


EDGE_CASE_TEXT = (
    st.text(st.sampled_from(' \t\r\n,"\\#\0\ufeff aé棚\U0001f375'), max_size=5)
    | st.text()
)


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.none() | EDGE_CASE_TEXT,
            st.none() | st.floats(),
            st.none() | EDGE_CASE_TEXT,
        ),
        min_size=60,
    )
)
def test_csv_export_round_trips(spark, tmp_path_factory, values):
    rows = [
        (row_id, *row)
        for row_id, row in enumerate([*values, ("x" * 200_000, 0.1 + 0.2, "\r")])
    ]
    df = create_local_dataframe(
        spark, rows, "id int, first string, number double, last string"
    )
    path = f"{tmp_path_factory.mktemp('export')}/out"
    write_csv(df, path)
    expected = [
        (row_id, first or None, value, last or None)
        for row_id, first, value, last in rows
    ]
    assert_rows_equal(read_csv_export(spark, path, df.schema), expected, tolerance=0)


def test_existing_export_is_not_overwritten(spark, odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        ingest.csv_sink(spark, odd_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]
