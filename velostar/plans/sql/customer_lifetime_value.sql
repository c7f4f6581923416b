WITH h AS (SELECT DISTINCT * FROM sales_order_header),
amt AS (SELECT sales_order_id, SUM(unit_price * order_qty) AS a FROM sales_order_detail GROUP BY 1),
per AS (
  SELECT h.customer_id, COUNT(DISTINCT h.sales_order_id) AS orders,
         CAST(COALESCE(SUM(amt.a), 0) AS DECIMAL(38,4)) AS revenue,
         MIN(CAST(h.order_date AS DATE)) AS first_order_day, MAX(CAST(h.order_date AS DATE)) AS last_order_day
  FROM h LEFT JOIN amt ON h.sales_order_id = amt.sales_order_id
  GROUP BY 1
)
SELECT *, CAST(revenue AS DOUBLE) / orders AS avg_order_value FROM per
