"""DuckDB reference queries that tests compare against the results of the ``encoding`` plans."""

CATEGORIES = "item_type, outlet_identifier, outlet_location_type, outlet_type"

HELD_OUT = "('0x' || substr(md5('12345|' || row_id), 1, 8))::BIGINT % 100 >= 80"

VALID_HISTORY = """(
    SELECT *, item_outlet_sales AS label FROM sales_history
    WHERE isfinite(item_outlet_sales) AND isfinite(item_visibility) AND isfinite(item_mrp)
      AND item_type IS NOT NULL AND outlet_identifier IS NOT NULL
      AND outlet_location_type IS NOT NULL AND outlet_type IS NOT NULL
)"""


def unpivot_categories_sql(table: str) -> str:
    """Build SQL that unpivots the categorical columns into ``column_name`` and ``level``, dropping nulls."""
    return f"(UNPIVOT {table} ON {CATEGORIES} INTO NAME column_name VALUE level)"


def _vocabulary_sql(table: str) -> str:
    return f"""
    SELECT column_name, level,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, level) - 1)::INT AS level_index,
           count(*) AS n_rows
    FROM {unpivot_categories_sql(table)} GROUP BY column_name, level
    """


def _nonzero_features_sql(table: str, key_columns: str) -> str:
    return f"""
    SELECT {key_columns}, (SELECT count(*) FROM layout)::INT AS width, position, value
    FROM (
        SELECT {key_columns}, column_name || '=' || level AS feature, 1::DOUBLE AS value FROM {unpivot_categories_sql(table)}
        UNION ALL
        SELECT {key_columns}, feature, value FROM (UNPIVOT {table} ON item_visibility, item_mrp INTO NAME feature VALUE value)
    ) JOIN layout USING (feature)
    WHERE value <> 0
    """


_LAYOUT_CTES = f"""
usable AS {VALID_HISTORY},
known AS ({_vocabulary_sql("usable")}),
layout AS (
    SELECT feature, (row_number() OVER (ORDER BY list_position(
        ['item_visibility', 'item_type', 'item_mrp', 'outlet_identifier', 'outlet_location_type', 'outlet_type'],
        column_name), level_index) - 1)::INT AS position
    FROM (
        SELECT column_name, column_name || '=' || level AS feature, level_index FROM known
        QUALIFY level_index < max(level_index) OVER (PARTITION BY column_name)
        UNION ALL
        VALUES ('item_visibility', 'item_visibility', 0), ('item_mrp', 'item_mrp', 0)
    )
),
problems AS (
    SELECT request_id, column_name, CASE WHEN level IS NULL THEN 'missing' ELSE 'unseen' END AS problem, level
    FROM (FROM score_requests UNPIVOT INCLUDE NULLS (level FOR column_name IN ({CATEGORIES})))
    ANTI JOIN known USING (column_name, level)
    UNION
    SELECT request_id, column_name, CASE WHEN value IS NULL THEN 'missing' ELSE 'not_finite' END, NULL
    FROM score_requests UNPIVOT INCLUDE NULLS (value FOR column_name IN (item_visibility, item_mrp))
    WHERE value IS NULL OR NOT isfinite(value)
)
"""

SPLIT_ASSIGNMENTS = f"SELECT row_id, CASE WHEN {HELD_OUT} THEN 'holdout' ELSE 'train' END AS split FROM sales_history"

HISTORY_VOCABULARY = _vocabulary_sql("sales_history")

_INDEX_COLUMNS = ", ".join(f"""coalesce(
        (SELECT level_index FROM known WHERE column_name = '{column}' AND level = {column}),
        (SELECT count(*) FROM known WHERE column_name = '{column}')
    )::DOUBLE AS {column}_index""" for column in CATEGORIES.split(", "))

INDEXED_REQUESTS = f"WITH known AS ({HISTORY_VOCABULARY}) SELECT request_id, {_INDEX_COLUMNS} FROM score_requests"

ONE_HOT_POSITIONS = f"""
WITH known AS (SELECT *, max(level_index) OVER (PARTITION BY column_name) AS width FROM ({HISTORY_VOCABULARY}))
SELECT row_id, column_name, width, nullif(level_index, width) AS hot_position
FROM {unpivot_categories_sql("sales_history")} JOIN known USING (column_name, level)
"""

DESIGN_MATRIX = (
    f"WITH {_LAYOUT_CTES} {_nonzero_features_sql('usable', 'row_id, label')}"
)

REQUEST_FEATURES = f"""
WITH {_LAYOUT_CTES}, scorable AS (SELECT * FROM score_requests ANTI JOIN problems USING (request_id))
{_nonzero_features_sql("scorable", "request_id")}
"""

FEATURE_STATISTICS = f"""
WITH {_LAYOUT_CTES}, entries AS ({_nonzero_features_sql("usable", "label")}),
size AS (SELECT nullif(count(*), 0) FROM usable),
sums AS (
    SELECT position, feature, count(value) AS n_nonzero,
           coalesce(sum(value), 0) / (FROM size) AS mean,
           coalesce(var_pop(value), 0) AS nonzero_variance, coalesce(avg(value), 0) AS nonzero_mean,
           count(value) / (FROM size) AS share,
           sum(value * (label - (SELECT avg(label) FROM usable))) / (FROM size) AS covariance
    FROM layout LEFT JOIN entries USING (position) GROUP BY position, feature
)
SELECT position, feature, n_nonzero, mean,
       sqrt(share * nonzero_variance + share * (1 - share) * nonzero_mean * nonzero_mean) AS sd,
       covariance / nullif(sd * (SELECT stddev_pop(label) FROM usable), 0) AS label_correlation
FROM sums
"""

CATEGORY_DEPENDENCIES = f"""
WITH levels AS (SELECT row_id, column_name, level FROM {unpivot_categories_sql("sales_history")}),
links AS (
    SELECT a.column_name AS from_column, b.column_name AS to_column, a.level, count(*) AS n
    FROM levels a JOIN levels b USING (row_id) GROUP BY a.column_name, b.column_name, a.level, b.level
), per_level AS (
    SELECT from_column, to_column, sum(n) AS n, max(n) AS n_usual, count(*) AS n_partners
    FROM links GROUP BY from_column, to_column, level
), names AS (SELECT unnest(string_split('{CATEGORIES}', ', ')) AS name),
pairs AS (SELECT a.name AS from_column, b.name AS to_column FROM names a JOIN names b ON a.name <> b.name)
SELECT from_column, to_column, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_levels,
       count(*) FILTER (n_partners = 1) AS n_determined, coalesce(sum(n - n_usual), 0)::BIGINT AS n_exceptions
FROM pairs LEFT JOIN per_level USING (from_column, to_column) GROUP BY from_column, to_column
"""

VOCABULARY_DRIFT = f"""
SELECT column_name, level, coalesce(t.n_rows, 0) AS train_rows, coalesce(s.n_rows, 0) AS score_rows,
       coalesce(t.n_rows / sum(t.n_rows) OVER (PARTITION BY column_name), 0) AS train_share,
       coalesce(s.n_rows / sum(s.n_rows) OVER (PARTITION BY column_name), 0) AS score_share,
       t.level_index AS train_index, s.level_index AS score_index
FROM ({HISTORY_VOCABULARY}) t FULL JOIN ({_vocabulary_sql("score_requests")}) s USING (column_name, level)
"""

REQUEST_SCORING_ERRORS = f"WITH {_LAYOUT_CTES} SELECT * FROM problems"
