"""DuckDB reference SQL for the baseline scores in ``diagnostics``, used in parity tests."""

from shelfcast.plans.encoding_sql import CATEGORIES, HELD_OUT, VALID_HISTORY

GROUP_MEAN_BASELINES = f"""
WITH usable AS (SELECT label, {HELD_OUT} AS held_out, item_id::VARCHAR AS item_id, {CATEGORIES} FROM {VALID_HISTORY}),
long AS (FROM usable UNPIVOT INCLUDE NULLS (value FOR baseline IN (item_id, {CATEGORIES}))),
means AS (SELECT baseline, value, avg(label) AS mean FROM long WHERE NOT held_out GROUP BY baseline, value),
scored AS (
    SELECT baseline, label, coalesce(mean, (SELECT avg(label) FROM usable WHERE NOT held_out)) AS prediction
    FROM long LEFT JOIN means USING (baseline, value) WHERE held_out
)
SELECT baseline, count(label) AS n_holdout, IF(n_holdout = 0, 0, sum(pow(label - prediction, 2))) AS sse,
       coalesce(var_pop(label) * count(label), 0) AS sst, 1 - sse / nullif(sst, 0) AS r2
FROM (SELECT unnest(string_split('item_id, {CATEGORIES}', ', ')) AS baseline) LEFT JOIN scored USING (baseline)
GROUP BY baseline
"""
