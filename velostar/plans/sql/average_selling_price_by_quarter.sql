SELECT p.product_id, d.year, d.quarter,
       CAST(SUM(f.total_sales) AS DOUBLE) / SUM(f.total_order_quantity) AS avg_selling_price, p.list_price,
       CAST(SUM(f.total_sales) AS DOUBLE) / SUM(f.total_order_quantity) / CAST(p.list_price AS DOUBLE) AS price_realisation
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.order_date = d.date
WHERE f.total_order_quantity > 0 AND f.total_sales IS NOT NULL
GROUP BY 1, 2, 3, p.list_price
