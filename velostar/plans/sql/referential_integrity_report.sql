SELECT 'detail_order' AS relation, COUNT(*) AS child_rows, COUNT(*) FILTER (WHERE sales_order_id IS NULL) AS null_refs,
       COUNT(*) FILTER (WHERE sales_order_id IS NOT NULL AND sales_order_id NOT IN (SELECT sales_order_id FROM sales_order_header WHERE sales_order_id IS NOT NULL)) AS orphan_rows
FROM sales_order_detail
UNION ALL
SELECT 'detail_product', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
FROM sales_order_detail
UNION ALL
SELECT 'header_customer', COUNT(*), COUNT(*) FILTER (WHERE customer_id IS NULL),
       COUNT(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM sales_customer WHERE customer_id IS NOT NULL))
FROM sales_order_header
UNION ALL
SELECT 'header_territory', COUNT(*), COUNT(*) FILTER (WHERE territory_id IS NULL),
       COUNT(*) FILTER (WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory WHERE territory_id IS NOT NULL))
FROM sales_order_header
UNION ALL
SELECT 'customer_territory', COUNT(*), COUNT(*) FILTER (WHERE territory_id IS NULL),
       COUNT(*) FILTER (WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory WHERE territory_id IS NOT NULL))
FROM sales_customer
UNION ALL
SELECT 'update_product', COUNT(*), COUNT(*) FILTER (WHERE product_id IS NULL),
       COUNT(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL))
FROM product_updates
UNION ALL
SELECT 'header_date', COUNT(*), COUNT(*) FILTER (WHERE order_date IS NULL),
       COUNT(*) FILTER (WHERE order_date IS NOT NULL AND CAST(order_date AS DATE) NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL))
FROM sales_order_header
