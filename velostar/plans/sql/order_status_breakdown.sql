WITH amt AS (SELECT sales_order_id, SUM(unit_price * order_qty) AS a FROM sales_order_detail GROUP BY 1)
SELECT h.status, CAST(year(h.order_date) AS INTEGER) AS year, COUNT(DISTINCT h.sales_order_id) AS orders,
       CAST(COALESCE(SUM(amt.a), 0) AS DECIMAL(38,4)) AS revenue
FROM (SELECT DISTINCT * FROM sales_order_header) h LEFT JOIN amt ON h.sales_order_id = amt.sales_order_id
GROUP BY 1, 2
