WITH dated AS (
  SELECT f.territory_id, f.order_date, f.total_sales FROM fact_sales f JOIN dim_date d ON f.order_date = d.date
), daily AS (
  SELECT territory_id, order_date AS order_day, SUM(total_sales) AS v FROM dated GROUP BY 1, 2
), bounds AS (
  SELECT territory_id, MIN(order_day) AS lo, MAX(order_day) AS hi FROM daily GROUP BY 1
), spine AS (
  SELECT b.territory_id, CAST(g.d AS DATE) AS order_day
  FROM bounds b, LATERAL (SELECT unnest(generate_series(b.lo, b.hi, INTERVAL 1 DAY)) AS d) g
)
SELECT s.territory_id, s.order_day,
       CAST(COALESCE((SELECT SUM(v) FROM daily x WHERE x.territory_id IS NOT DISTINCT FROM s.territory_id
                      AND x.order_day = s.order_day), 0) AS DECIMAL(38,4)) AS day_revenue,
       CAST(COALESCE((SELECT SUM(v) FROM daily x WHERE x.territory_id IS NOT DISTINCT FROM s.territory_id
                      AND x.order_day BETWEEN s.order_day - 27 AND s.order_day), 0) AS DECIMAL(38,4))
         AS trailing_28d_revenue
FROM spine s
