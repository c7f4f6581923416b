WITH dated AS (
  SELECT f.* FROM fact_sales f JOIN dim_date d ON f.order_date = d.date
), anchor AS (SELECT MAX(order_date) AS a FROM dated),
ttm AS (
  SELECT p.product_id, p.product_subcategory_name,
         COALESCE(SUM(CASE WHEN f.order_date > CAST(an.a - INTERVAL 12 MONTH AS DATE) AND f.order_date <= an.a
                  THEN (f.unit_price - p.standard_cost) * f.total_order_quantity END), 0) AS cur,
         COALESCE(SUM(CASE WHEN f.order_date > CAST(an.a - INTERVAL 24 MONTH AS DATE)
                            AND f.order_date <= CAST(an.a - INTERVAL 12 MONTH AS DATE)
                  THEN (f.unit_price - p.standard_cost) * f.total_order_quantity END), 0) AS pri
  FROM dated f JOIN dim_product p ON f.product_id = p.product_id CROSS JOIN anchor an
  GROUP BY 1, 2
)
SELECT product_id, product_subcategory_name, CAST(cur AS DECIMAL(38,4)) AS current_ttm_margin,
       CAST(pri AS DECIMAL(38,4)) AS prior_ttm_margin,
       CASE WHEN pri = 0 THEN NULL
            WHEN pri < 0 AND cur > 0 THEN CAST(cur - pri AS DOUBLE) / ABS(CAST(pri AS DOUBLE))
            ELSE CAST(cur - pri AS DOUBLE) / CAST(pri AS DOUBLE) END AS margin_growth_rate
FROM ttm
