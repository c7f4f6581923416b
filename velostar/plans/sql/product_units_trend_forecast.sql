WITH q AS (
  SELECT p.product_id, d.year * 4 + d.quarter AS t, SUM(f.total_order_quantity) AS u
  FROM fact_sales f JOIN dim_date d ON f.order_date = d.date JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2
), s AS (
  SELECT product_id, COUNT(*) AS n, regr_slope(CAST(u AS DOUBLE), CAST(t AS DOUBLE)) AS b,
         regr_intercept(CAST(u AS DOUBLE), CAST(t AS DOUBLE)) AS a, MAX(t) AS tmax
  FROM q WHERE u IS NOT NULL GROUP BY 1
)
SELECT product_id, n AS fitted_quarters, b AS slope, a + b * (tmax + 1) AS forecast_units FROM s WHERE n >= 3
