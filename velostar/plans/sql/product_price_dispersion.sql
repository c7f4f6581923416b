SELECT p.product_id, p.list_price, COUNT(*) AS lines, MIN(d.unit_price) AS min_price, MAX(d.unit_price) AS max_price,
       AVG(CAST(d.unit_price AS DOUBLE)) AS avg_price,
       CAST(COUNT(*) FILTER (WHERE d.unit_price < p.list_price) AS DOUBLE) / COUNT(*) AS below_list_share
FROM sales_order_detail d JOIN dim_product p ON d.product_id = p.product_id
WHERE d.unit_price IS NOT NULL
GROUP BY 1, 2
