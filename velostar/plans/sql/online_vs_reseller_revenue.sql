SELECT CAST(year(h.order_date) AS INTEGER) AS year, h.online_order_flag,
       CAST(SUM(d.unit_price * d.order_qty) AS DECIMAL(38,4)) AS revenue,
       COUNT(DISTINCT h.sales_order_id) AS orders
FROM (SELECT DISTINCT * FROM sales_order_header) h
JOIN sales_order_detail d ON d.sales_order_id = h.sales_order_id
WHERE h.order_date IS NOT NULL
GROUP BY 1, 2
