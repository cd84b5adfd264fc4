"""Test helpers for asserting on query results and simulating a streaming crash."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_rows_equal(actual_df: DataFrame, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match in any order, including duplicates; floats may differ by a relative ``tolerance``."""
    actual_rows = sorted(
        (tuple(row.values()) for row in actual_df.toArrow().to_pylist()),
        key=_row_sort_key,
    )
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(
                _approx_if_float(value, tolerance) for value in expected_row
            )


def assert_matches_sql(
    actual_df: DataFrame, sql: str, data_dir: str, tolerance: float = 0
) -> None:
    with duckdb.connect() as conn:
        for table_path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM read_parquet('{table_path}')"
            )
        cursor = conn.execute(sql)
        assert actual_df.columns == [column[0] for column in cursor.description]
        assert_rows_equal(actual_df, cursor.fetchall(), tolerance)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _approx_if_float(value, tolerance: float):
    return (
        pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
        if isinstance(value, float)
        else value
    )


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point error cannot misalign the compared rows."""
    exact_key = [
        "" if isinstance(value, float) else f"{value is None}{value}" for value in row
    ]
    float_key = [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_key, float_key
