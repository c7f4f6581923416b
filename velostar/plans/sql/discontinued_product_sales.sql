SELECT p.product_id, p.discontinued_date, COUNT(*) AS lines,
       CAST(COALESCE(SUM(d.order_qty), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(d.unit_price * d.order_qty), 0) AS DECIMAL(38,4)) AS revenue,
       MIN(CAST(h.order_date AS DATE)) AS first_day, MAX(CAST(h.order_date AS DATE)) AS last_day
FROM sales_order_detail d
JOIN (SELECT DISTINCT * FROM sales_order_header) h ON d.sales_order_id = h.sales_order_id
JOIN dim_product p ON d.product_id = p.product_id
WHERE p.discontinued_date IS NOT NULL AND CAST(h.order_date AS DATE) > p.discontinued_date
GROUP BY 1, 2
