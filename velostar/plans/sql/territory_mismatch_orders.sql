SELECT h.territory_id AS order_territory_id, c.territory_id AS customer_territory_id,
       COUNT(DISTINCT h.sales_order_id) AS orders
FROM (SELECT DISTINCT * FROM sales_order_header) h
JOIN sales_customer c ON h.customer_id = c.customer_id
WHERE c.territory_id IS NOT NULL AND c.territory_id IS DISTINCT FROM h.territory_id
GROUP BY 1, 2
