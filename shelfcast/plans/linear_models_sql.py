"""DuckDB reference query that tests compare against the per-outlet fits in ``linear_models``."""

PER_OUTLET_LEAST_SQUARES = """
WITH points AS (
    SELECT outlet_identifier, item_visibility AS a, item_mrp AS b, item_outlet_sales AS y FROM sales_history
    WHERE outlet_identifier IS NOT NULL AND isfinite(a) AND isfinite(b) AND isfinite(y)
), slopes AS (
    SELECT outlet_identifier,
           CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b) AND pow(corr(a, b), 2) <= 1 - 1e-9
                THEN var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2) END AS determinant,
           (covar_pop(y, a) * var_pop(b) - covar_pop(y, b) * covar_pop(a, b)) / determinant AS visibility_slope,
           (covar_pop(y, b) * var_pop(a) - covar_pop(y, a) * covar_pop(a, b)) / determinant AS mrp_slope
    FROM points GROUP BY outlet_identifier
)
SELECT outlet_identifier, count(*) AS n_rows, avg(y - visibility_slope * a - mrp_slope * b) AS intercept,
       visibility_slope, mrp_slope,
       1 - var_pop(y - visibility_slope * a - mrp_slope * b) / nullif(var_pop(y), 0) AS r2
FROM points JOIN slopes USING (outlet_identifier) GROUP BY outlet_identifier, visibility_slope, mrp_slope
"""
