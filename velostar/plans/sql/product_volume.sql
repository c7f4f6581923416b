SELECT p.product_id, p.product_name, p.product_category_name, p.inventory_quantity,
       CAST(SUM(f.total_order_quantity) AS BIGINT) AS total_volume_sold
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
GROUP BY 1, 2, 3, 4
