SELECT CAST(h.order_date AS DATE) AS order_day,
       CAST(SUM(d.unit_price * d.order_qty) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(d.order_qty) AS BIGINT) AS units
FROM sales_order_detail d JOIN (SELECT DISTINCT * FROM sales_order_header) h ON d.sales_order_id = h.sales_order_id
GROUP BY 1
