SELECT p.product_id, p.product_subcategory_name, CAST(SUM(f.total_order_quantity) AS BIGINT) AS units,
       CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM((p.standard_cost - f.unit_price) * f.total_order_quantity) AS DECIMAL(38,4)) AS loss
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
WHERE f.unit_price < p.standard_cost
GROUP BY 1, 2
