WITH anchor AS (SELECT MAX(d.date) AS a FROM fact_sales f JOIN dim_date d ON f.order_date = d.date),
owners AS (SELECT DISTINCT sales_order_id, customer_id FROM sales_order_header),
rows AS (
  SELECT o.customer_id, f.sales_order_id, f.order_date, f.total_sales,
         f.order_date > CAST(an.a - INTERVAL 12 MONTH AS DATE) AND f.order_date <= an.a AS cur,
         f.order_date > CAST(an.a - INTERVAL 24 MONTH AS DATE) AND f.order_date <= CAST(an.a - INTERVAL 12 MONTH AS DATE) AS pri
  FROM fact_sales f JOIN owners o ON f.sales_order_id = o.sales_order_id CROSS JOIN anchor an
)
SELECT customer_id, MAX(order_date) FILTER (WHERE pri) AS last_order_day,
       COUNT(DISTINCT sales_order_id) FILTER (WHERE pri) AS prior_orders,
       CAST(SUM(total_sales) FILTER (WHERE pri) AS DECIMAL(38,4)) AS prior_revenue
FROM rows GROUP BY 1
HAVING COUNT(*) FILTER (WHERE pri) > 0 AND COUNT(*) FILTER (WHERE cur) = 0
