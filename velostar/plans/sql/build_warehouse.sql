SELECT 'fact_sales' AS table_name, COUNT(*) AS row_count FROM fact_sales
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_territory', COUNT(*) FROM dim_territory
UNION ALL SELECT 'dim_date', COUNT(*) FROM (
  SELECT unnest(generate_series(MIN(CAST(order_date AS DATE)), MAX(CAST(order_date AS DATE)), INTERVAL 1 DAY))
  FROM sales_order_header)
