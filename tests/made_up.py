"""Small synthetic retail tables that cover edge cases for tests."""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.projection import usable_rows
from shelfcast.runtime import create_local_dataframe
from shelfcast.spec import FeatureSpec

_SHELF_FIELDS = {
    "item_id": pa.int64(),
    "shelf_facings": pa.int32(),
    "shelf_note": pa.string(),
    "item_visibility": pa.float64(),
    "item_type": pa.string(),
    "item_mrp": pa.float64(),
    "outlet_identifier": pa.string(),
    "outlet_location_type": pa.string(),
    "outlet_type": pa.string(),
}
_TIMESTAMP_TYPE = pa.timestamp("us")
_SALES_FIELDS = {"item_outlet_sales": pa.float64()}
_LINE_FIELDS = {
    "line_id": pa.int64(),
    "file_name": pa.string(),
    "line_no": pa.int32(),
    "line": pa.string(),
}
_ITEM_COLUMNS = ("item_id", "item_visibility", "item_type", "item_mrp")
_OUTLET_COLUMNS = ("outlet_identifier", "outlet_location_type", "outlet_type")

SCHEMAS = {
    "sales_history": {
        "row_id": pa.int64(),
        **_SHELF_FIELDS,
        **_SALES_FIELDS,
        "sales_week": pa.date32(),
        "loaded_at": _TIMESTAMP_TYPE,
    },
    "score_requests": {
        "request_id": pa.int64(),
        **_SHELF_FIELDS,
        "requested_at": _TIMESTAMP_TYPE,
    },
    "reported_sales": {
        "report_id": pa.int64(),
        "request_id": pa.int64(),
        **_SALES_FIELDS,
        "reported_at": _TIMESTAMP_TYPE,
    },
    "train_csv_lines": _LINE_FIELDS,
    "score_csv_lines": _LINE_FIELDS,
    "item_catalog": {column: _SHELF_FIELDS[column] for column in _ITEM_COLUMNS},
    "outlets": {column: _SHELF_FIELDS[column] for column in _OUTLET_COLUMNS},
}

SCORING_HEADER = (
    "Record_Key,Item_Id,Shelf_Facings,Shelf_Note,Item_Visibility,Item_Type,Item_MRP,"
    "Outlet_Identifier,Outlet_Location_Type,Outlet_Type"
)
TRAINING_HEADER = SCORING_HEADER + ",Item_Outlet_Sales"

# The last two levels sort differently by code point than by UTF-16 code unit.
_ITEM_TYPES = [
    "tea",
    "Tea",
    "tea ",
    "",
    'rice, 12"',
    "crème",
    "cre\u0300me",
    "a\\b",
    "\uff5e",
    "\U0001f375",
]
_OUTLETS = [
    ("hub", "city", "market"),
    ("north", "city", "kiosk"),
    ("south", "town", "market"),
    ("east", "town", "kiosk"),
    ("it's west", "town", "market"),
    ("depot", "remote", "warehouse"),
]
_NOTES = [
    None,
    None,
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "棚" * 3000,
]
_DIRTY_VALUES = {
    "item_id": [None],
    "item_visibility": [None, math.nan, math.inf, 0.0, 0.0, -0.0],
    "item_type": [None],
    "item_mrp": [None, math.nan, -math.inf, 0.0],
    "outlet_identifier": [None],
    "outlet_location_type": [None],
    "outlet_type": [None],
}
_UNSEEN_LEVELS = {
    "item_type": "TEA",
    "outlet_identifier": "new",
    "outlet_location_type": "",
    "outlet_type": "van",
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name])), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def make_edge_case_tables(n_rows: int = 600) -> dict[str, list[dict]]:
    """Generate all seven tables, skewed so that one outlet and one item each account for over a third of the rows."""
    rng = random.Random(7)
    history = [_make_history_row(rng, row_id) for row_id in range(-5, n_rows)]
    history += [{**row, "row_id": n_rows + i} for i, row in enumerate(history[:40])]
    requests = [_make_request(rng, request_id) for request_id in range(n_rows // 2)]
    reports = [
        _make_report(rng, report_id, requests) for report_id in range(n_rows // 2)
    ]
    catalog = [
        {**_make_shelf_row(rng, new_levels=True), "item_id": item_id}
        for item_id in range(40)
    ]
    outlets = [
        *_OUTLETS[:-2],
        ("it's west", None, "market"),
        ("depot", "remote", "van"),
        ("new", "city", "kiosk"),
    ]
    return {
        "sales_history": rng.sample(history, len(history)),
        "score_requests": requests + rng.choices(requests, k=60),
        "reported_sales": reports + rng.choices(reports, k=30),
        "train_csv_lines": _csv_lines(rng, "train", TRAINING_HEADER, n_rows),
        "score_csv_lines": _csv_lines(rng, "score", SCORING_HEADER, n_rows // 2),
        "item_catalog": catalog,
        "outlets": [dict(zip(_OUTLET_COLUMNS, outlet)) for outlet in outlets],
    }


def _make_shelf_row(rng: random.Random, new_levels: bool = False) -> dict:
    row = {
        "item_id": rng.choice([1, rng.randrange(2, 120)]),
        "shelf_facings": rng.choice([None, 1, 2, 3]),
        "shelf_note": rng.choice(_NOTES),
        "item_visibility": round(rng.random() / 4, 3),
        "item_type": rng.choice(_ITEM_TYPES),
        "item_mrp": round(rng.uniform(20, 300), 1),
        **dict(zip(_OUTLET_COLUMNS, rng.choice([_OUTLETS[0], _OUTLETS[0], *_OUTLETS]))),
    }
    for column, values in _DIRTY_VALUES.items():
        if rng.random() < 0.02:
            row[column] = rng.choice(values)
    for column, level in _UNSEEN_LEVELS.items():
        if new_levels and rng.random() < 0.03:
            row[column] = level
    return row


def _generate_sales(rng: random.Random, row: dict) -> float | None:
    if rng.random() < 0.05:
        return rng.choice([None, math.nan, math.inf, 0.0, -80.5, 9000.0])
    price = (
        row["item_mrp"] if row["item_mrp"] and math.isfinite(row["item_mrp"]) else 100
    )
    units = {"kiosk": 4, "warehouse": 25}.get(row["outlet_type"], 12) + len(
        row["item_type"] or ""
    ) / 3
    return round(price * units * rng.uniform(0.7, 1.3), 2)


def _make_history_row(rng: random.Random, row_id: int) -> dict:
    row = _make_shelf_row(rng)
    week = date(2023, 1, 2) + timedelta(weeks=rng.randrange(70))
    return {
        "row_id": row_id,
        **row,
        "item_outlet_sales": _generate_sales(rng, row),
        "sales_week": None if rng.random() < 0.02 else week,
        "loaded_at": datetime(week.year, week.month, week.day)
        + timedelta(days=rng.choice([-20, 5, 7, 9.9, 130])),
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    # Use few distinct timestamps to force ties on both sides of day and week (Monday) boundaries.
    requested_at = datetime(2025, 1, 6) + timedelta(
        days=rng.randrange(0, 22, 7), seconds=rng.choice([-1, 0, 50_000])
    )
    return {
        "request_id": request_id,
        **_make_shelf_row(rng, new_levels=True),
        "requested_at": requested_at,
    }


def _make_report(rng: random.Random, report_id: int, requests: list[dict]) -> dict:
    request = rng.choice(requests)
    return {
        "report_id": report_id,
        "request_id": rng.choice([None, -1, *[request["request_id"]] * 20]),
        "item_outlet_sales": _generate_sales(rng, request),
        "reported_at": request["requested_at"]
        + timedelta(days=rng.choice([-2, 7, 7, 90])),
    }


def _csv_lines(
    rng: random.Random, prefix: str, header: str, n_records: int
) -> list[dict]:
    labeled = header == TRAINING_HEADER
    files = {
        f"{prefix}_{name}.csv": [header] for name in ("a", "b +1%", "c", "header_only")
    }
    for key in range(n_records):
        row = _make_shelf_row(rng, new_levels=not labeled)
        row["shelf_note"] = row["shelf_note"] and " ".join(
            row["shelf_note"].splitlines()
        )
        fields = [
            rng.choice([None, f"00{key}", *[key] * 20]),
            *row.values(),
            *[_generate_sales(rng, row)] * labeled,
        ]
        if rng.random() < 0.1:
            fields[rng.choice([2, 4, 6])] = rng.choice(
                ["n/a", "129,50", "4.2%", "3.0", " 7", "7.1E-02", "+.5", "1d"]
            )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        # Inject malformed lines.
        if rng.random() < 0.08:
            line = rng.choice(
                ["", "   ", line + ",extra", line + ",", line[:12], '1,2,3,"cut, short']
            )
        files[rng.choice(list(files)[:3])] += [line] * rng.choice([1] * 15 + [2])
    numbered_lines = [
        (name, i + 1, line)
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    return [
        dict(zip(_LINE_FIELDS, (line_id, *entry)))
        for line_id, entry in enumerate(numbered_lines)
    ]


def write_csv_files(output_dir: Path, lines: list[dict]) -> str:
    """Write one CSV file per ``file_name``, ordered by ``line_no``, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in {line["file_name"] for line in lines}:
        file_lines = sorted(
            (line["line_no"], line["line"])
            for line in lines
            if line["file_name"] == name
        )
        (output_dir / name).write_text(
            "".join(f"{text}\n" for _, text in file_lines), encoding="utf-8"
        )
    return str(output_dir)


SMALL_SALES_SPEC = FeatureSpec(
    "sales",
    ("visibility", "kind", "price", "outlet", "place", "format"),
    ("kind", "outlet", "place", "format"),
)


def make_small_sales_df(spark: SparkSession) -> DataFrame:
    """Return six valid rows with ``sales = 2 * price + 5``, small enough to check by hand."""
    rows = [
        (0.01, "tea", 10.0, "O1", "north", "kiosk", 25.0),
        (0.02, "tea", 20.0, "O1", "north", "kiosk", 45.0),
        (0.00, "tea", 30.0, "O2", "north", "market", 65.0),
        (0.04, "rice", 40.0, "O2", "north", "market", 85.0),
        (0.03, "rice", 50.0, "O3", "south", "market", 105.0),
        (0.05, "soap", 60.0, "O3", "south", "market", 125.0),
    ]
    schema = "visibility double, kind string, price double, outlet string, place string, format string, sales double"
    return usable_rows(create_local_dataframe(spark, rows, schema), SMALL_SALES_SPEC)
