SELECT p.product_category_name, d.year, d.quarter,
       CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(f.total_order_quantity) AS BIGINT) AS units,
       CAST(COUNT(DISTINCT f.sales_order_id) AS BIGINT) AS orders
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.order_date = d.date
GROUP BY 1, 2, 3
