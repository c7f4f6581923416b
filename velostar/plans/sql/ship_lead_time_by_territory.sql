WITH h AS (
  SELECT territory_id, CAST(year(order_date) AS INTEGER) AS order_year,
         CAST(ship_date AS DATE) - CAST(order_date AS DATE) AS ship_days,
         CAST(ship_date AS DATE) > CAST(due_date AS DATE) AS late
  FROM (SELECT DISTINCT * FROM sales_order_header)
  WHERE status = 5 AND order_date IS NOT NULL AND ship_date IS NOT NULL
)
SELECT territory_id, order_year, COUNT(*) AS shipped_orders, AVG(ship_days) AS avg_ship_days,
       CAST(MAX(ship_days) AS INTEGER) AS max_ship_days, COUNT(*) FILTER (WHERE late) AS late_orders
FROM h GROUP BY 1, 2
