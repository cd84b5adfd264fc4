"""Test query results against equivalent SQL run in DuckDB."""

import pytest

from shelfcast.plans import (
    diagnostics,
    diagnostics_sql,
    encoding,
    encoding_sql,
    ingest,
    ingest_sql,
    linear_models,
    linear_models_sql,
    streams,
    streams_sql,
)
from tests import made_up
from tests.checks import assert_matches_sql

EXACT = 0
ROUNDING_TOLERANCE = 1e-8

CASES = [
    (ingest.csv_scan, ingest_sql.TYPED_CSV_RECORDS, EXACT),
    (ingest.csv_infer_schema, ingest_sql.INFERRED_CSV_TYPES, EXACT),
    (ingest.csv_validated_load, ingest_sql.RECORD_COUNTS_PER_FILE, EXACT),
    (ingest.csv_sink, ingest_sql.EXPORTED_REQUESTS, EXACT),
    (ingest.schema_profile, ingest_sql.COLUMN_PROFILES, EXACT),
    (ingest.select_labeled, ingest_sql.LABELED_COLUMNS, EXACT),
    (ingest.select_scoring, ingest_sql.SCORING_COLUMNS, EXACT),
    (ingest.preview, ingest_sql.FIRST_LABELED_ROWS, EXACT),
    (encoding.train_test_split, encoding_sql.SPLIT_ASSIGNMENTS, EXACT),
    (encoding.string_index_fit, encoding_sql.HISTORY_VOCABULARY, EXACT),
    (encoding.string_index_apply, encoding_sql.INDEXED_REQUESTS, EXACT),
    (encoding.one_hot_encode, encoding_sql.ONE_HOT_POSITIONS, EXACT),
    (encoding.featurize, encoding_sql.DESIGN_MATRIX, EXACT),
    (encoding.featurize_requests, encoding_sql.REQUEST_FEATURES, EXACT),
    (encoding.feature_summary, encoding_sql.FEATURE_STATISTICS, ROUNDING_TOLERANCE),
    (encoding.category_nesting, encoding_sql.CATEGORY_DEPENDENCIES, EXACT),
    (encoding.vocabulary_drift, encoding_sql.VOCABULARY_DRIFT, EXACT),
    (encoding.unscorable_requests, encoding_sql.REQUEST_SCORING_ERRORS, EXACT),
    (
        linear_models.per_outlet_models,
        linear_models_sql.PER_OUTLET_LEAST_SQUARES,
        ROUNDING_TOLERANCE,
    ),
    (diagnostics.r2_score, diagnostics_sql.GROUP_MEAN_BASELINES, ROUNDING_TOLERANCE),
    (streams.stream_unseen_levels, streams_sql.UNSEEN_LEVELS_PER_DAY, EXACT),
]
parametrize_cases = pytest.mark.parametrize(
    ("query", "sql", "tolerance"), CASES, ids=[case[0].__name__ for case in CASES]
)


@parametrize_cases
def test_matches_sql(spark, data_dir, query, sql, tolerance):
    assert_matches_sql(query(spark, data_dir), sql, data_dir, tolerance)


@parametrize_cases
def test_matches_sql_on_empty_tables(spark, tmp_path, query, sql, tolerance):
    empty_dir = made_up.write_tables(tmp_path, dict.fromkeys(made_up.SCHEMAS, []))
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir, tolerance)
