"""DuckDB reference query that tests compare against the stream's final counts of unseen levels."""

from shelfcast.plans.encoding_sql import unpivot_categories_sql

UNSEEN_LEVELS_PER_DAY = f"""
SELECT requested_at::DATE AS request_day, column_name, level, count(DISTINCT request_id) AS n_requests
FROM {unpivot_categories_sql("score_requests")} ANTI JOIN {unpivot_categories_sql("sales_history")} USING (column_name, level)
GROUP BY request_day, column_name, level
"""
