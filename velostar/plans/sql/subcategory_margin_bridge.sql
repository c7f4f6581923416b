WITH dated AS (
  SELECT f.* FROM fact_sales f JOIN dim_date d ON f.order_date = d.date
), anchor AS (SELECT MAX(order_date) AS a FROM dated),
windowed AS (
  SELECT p.product_subcategory_name, f.unit_price, f.total_order_quantity, p.standard_cost,
         f.order_date > CAST(an.a - INTERVAL 12 MONTH AS DATE) AND f.order_date <= an.a AS in_cur,
         f.order_date > CAST(an.a - INTERVAL 24 MONTH AS DATE)
           AND f.order_date <= CAST(an.a - INTERVAL 12 MONTH AS DATE) AS in_pri
  FROM dated f JOIN dim_product p ON f.product_id = p.product_id CROSS JOIN anchor an
), totals AS (
  SELECT product_subcategory_name,
         COALESCE(SUM(CASE WHEN in_cur THEN (unit_price - standard_cost) * total_order_quantity END), 0) AS cur,
         COALESCE(SUM(CASE WHEN in_pri THEN (unit_price - standard_cost) * total_order_quantity END), 0) AS pri,
         COALESCE(SUM(CASE WHEN in_cur AND unit_price IS NOT NULL THEN total_order_quantity END), 0) AS cur_units,
         COALESCE(SUM(CASE WHEN in_pri AND unit_price IS NOT NULL THEN total_order_quantity END), 0) AS pri_units
  FROM windowed GROUP BY 1
)
SELECT product_subcategory_name,
       CAST(cur AS DECIMAL(38,4)) AS current_ttm_margin,
       CAST(pri AS DECIMAL(38,4)) AS prior_ttm_margin,
       CAST(cur_units AS BIGINT) AS current_units,
       CAST(pri_units AS BIGINT) AS prior_units,
       CAST(cur - pri AS DECIMAL(38,4)) AS margin_change,
       CASE WHEN pri_units = 0 THEN CAST(cur - pri AS DOUBLE)
            ELSE (cur_units - pri_units) * CAST(pri AS DOUBLE) / pri_units END AS volume_effect,
       CAST(cur - pri AS DOUBLE)
         - CASE WHEN pri_units = 0 THEN CAST(cur - pri AS DOUBLE)
                ELSE (cur_units - pri_units) * CAST(pri AS DOUBLE) / pri_units END AS rate_effect
FROM totals
