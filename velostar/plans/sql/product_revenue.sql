SELECT p.product_id, p.product_name, p.product_category_name, p.standard_cost,
       CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS total_revenue
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3, 4
