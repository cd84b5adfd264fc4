"""DuckDB reference queries that tests compare against the results of the ``ingest`` plans."""

_PREDICTORS = "item_visibility, item_type, item_mrp, outlet_identifier, outlet_location_type, outlet_type"


def _split_fields_sql(table: str) -> str:
    """Build SQL that splits each non-blank line into the field list ``f``, with empty fields as null."""
    return f"""
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda raw: nullif(CASE WHEN starts_with(raw, '"')
            THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)', 1), '""', '"') ELSE raw END, '')
    ) AS f
    FROM {table} WHERE trim(line, ' ') <> ''
    """


def _parse_integer_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def _parse_double_sql(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS DOUBLE) END"


def _profile_columns_sql(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, name AS column_name, cid::INT AS position,
           CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type = 'INTEGER' THEN 'int'
                WHEN type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {table}) AS n_rows,
           (SELECT count(*) FROM {table}) - count(value) AS n_null,
           count(*) FILTER (type = 'DOUBLE' AND value IN ('nan', '-nan', 'inf', '-inf')) AS n_not_finite
    FROM pragma_table_info('{table}')
    LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*)) USING (name)
    GROUP BY name, cid, type
    """


TYPED_CSV_RECORDS = f"""
SELECT file_name,
       {_parse_integer_sql("f[1]", "BIGINT")} AS record_key,
       {_parse_integer_sql("f[2]", "BIGINT")} AS item_id,
       {_parse_integer_sql("f[3]", "INT")} AS shelf_facings,
       f[4] AS shelf_note,
       {_parse_double_sql("f[5]")} AS item_visibility,
       f[6] AS item_type,
       {_parse_double_sql("f[7]")} AS item_mrp,
       f[8] AS outlet_identifier,
       f[9] AS outlet_location_type,
       f[10] AS outlet_type,
       {_parse_double_sql("f[11]")} AS item_outlet_sales,
       f IS NULL AS malformed
FROM (SELECT file_name, CASE WHEN len(f) = 11 THEN f END AS f FROM ({_split_fields_sql("train_csv_lines")}) WHERE line_no > 1)
"""

INFERRED_CSV_TYPES = f"""
WITH lines AS (
    SELECT 'train' AS source, * FROM ({_split_fields_sql("train_csv_lines")})
    UNION ALL
    SELECT 'score' AS source, * FROM ({_split_fields_sql("score_csv_lines")})
), fields AS (
    SELECT source, line_no, len(f) AS n_fields, generate_subscripts(f, 1) - 1 AS position, unnest(f) AS text
    FROM lines
), header AS (
    SELECT DISTINCT source, n_fields, position, text AS column_name FROM fields WHERE line_no = 1
)
SELECT source, position::INT AS position, column_name,
       CASE count(text)
           WHEN 0 THEN 'string'
           WHEN count({_parse_integer_sql("text", "INT")}) THEN 'int'
           WHEN count({_parse_integer_sql("text", "BIGINT")}) THEN 'bigint'
           WHEN count({_parse_double_sql("text")}) THEN 'double'
           ELSE 'string'
       END AS data_type,
       count(text) AS n_values
FROM header LEFT JOIN (SELECT * FROM fields WHERE line_no > 1) USING (source, n_fields, position)
GROUP BY source, position, column_name
"""

RECORD_COUNTS_PER_FILE = f"""
WITH records AS (
    SELECT file_name,
           CASE WHEN len(f) <> 11 THEN 'malformed'
                WHEN list_count(f[5:11]) < 7 THEN 'missing'
                WHEN isfinite({_parse_double_sql("f[5]")}) AND isfinite({_parse_double_sql("f[7]")}) AND isfinite({_parse_double_sql("f[11]")})
                    THEN 'loaded'
                ELSE 'not_numeric' END AS outcome
    FROM ({_split_fields_sql("train_csv_lines")}) WHERE line_no > 1
)
SELECT file_name,
       count(outcome) AS n_records,
       count(*) FILTER (outcome = 'malformed') AS n_malformed,
       count(*) FILTER (outcome = 'missing') AS n_missing,
       count(*) FILTER (outcome = 'not_numeric') AS n_not_numeric,
       count(*) FILTER (outcome = 'loaded') AS n_loaded
FROM (SELECT DISTINCT file_name FROM train_csv_lines) LEFT JOIN records USING (file_name)
GROUP BY file_name
"""

EXPORTED_REQUESTS = """
SELECT request_id, nullif(shelf_note, '') AS shelf_note, item_visibility, nullif(item_type, '') AS item_type,
       item_mrp, nullif(outlet_identifier, '') AS outlet_identifier,
       nullif(outlet_location_type, '') AS outlet_location_type, nullif(outlet_type, '') AS outlet_type
FROM score_requests
"""

COLUMN_PROFILES = f"{_profile_columns_sql('sales_history')} UNION ALL {_profile_columns_sql('score_requests')}"

LABELED_COLUMNS = (
    f"SELECT row_id, item_outlet_sales AS label, {_PREDICTORS} FROM sales_history"
)

SCORING_COLUMNS = f"SELECT request_id, {_PREDICTORS} FROM score_requests"

FIRST_LABELED_ROWS = f"{LABELED_COLUMNS} ORDER BY row_id LIMIT 20"
