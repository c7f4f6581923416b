WITH anchor AS (SELECT MAX(d.date) AS a FROM fact_sales f JOIN dim_date d ON f.order_date = d.date),
u AS (
  SELECT f.product_id, SUM(f.total_order_quantity) AS u
  FROM fact_sales f JOIN dim_date d ON f.order_date = d.date CROSS JOIN anchor an
  WHERE d.date > an.a - 90 AND d.date <= an.a GROUP BY 1
), r AS (
  SELECT p.product_id, p.inventory_quantity, CAST(COALESCE(u.u, 0) AS BIGINT) AS units_90d,
         CAST(COALESCE(u.u, 0) AS DOUBLE) / 90 AS daily_rate
  FROM dim_product p LEFT JOIN u ON p.product_id = u.product_id
)
SELECT *, CASE WHEN inventory_quantity IS NOT NULL AND daily_rate > 0 THEN inventory_quantity / daily_rate END AS cover_days FROM r
