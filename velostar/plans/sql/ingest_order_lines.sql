SELECT * FROM sales_order_detail
WHERE product_id IS NOT NULL AND unit_price IS NOT NULL AND order_qty IS NOT NULL
