WITH baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM sales_order_detail
    WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, COUNT(*) AS product_orders FROM baskets GROUP BY 1),
all_orders AS (SELECT COUNT(DISTINCT sales_order_id) AS n FROM sales_order_detail)
SELECT x.product_id AS product_a, y.product_id AS product_b, CAST(COUNT(*) AS BIGINT) AS orders,
       COUNT(*) / CAST(o.n AS DOUBLE) AS support,
       COUNT(*) / CAST(p.product_orders AS DOUBLE) AS confidence_a_to_b
FROM baskets x
JOIN baskets y ON x.sales_order_id = y.sales_order_id AND x.product_id < y.product_id
JOIN per_product p ON p.product_id = x.product_id
CROSS JOIN all_orders o
GROUP BY x.product_id, y.product_id, o.n, p.product_orders
HAVING COUNT(*) >= 20
