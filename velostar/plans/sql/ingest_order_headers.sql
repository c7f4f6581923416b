SELECT DISTINCT h.* FROM sales_order_header h
WHERE h.order_date IS NOT NULL AND CAST(h.order_date AS DATE) IN (SELECT date FROM dim_date)
