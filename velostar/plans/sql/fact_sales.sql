-- The sales fact: order lines joined to their header and the header's customer,
-- summed on the six fact keys (repeats and corrections add up).
SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id, c.territory_id,
       CAST(h.order_date AS DATE) AS order_date, d.unit_price,
       CAST(SUM(d.order_qty) AS BIGINT) AS total_order_quantity,
       CAST(SUM(d.unit_price * d.order_qty) AS DECIMAL(19,4)) AS total_sales
FROM sales_order_detail d
JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
JOIN sales_customer c ON h.customer_id = c.customer_id
GROUP BY d.sales_order_detail_id, d.sales_order_id, d.product_id, c.territory_id,
         CAST(h.order_date AS DATE), d.unit_price
