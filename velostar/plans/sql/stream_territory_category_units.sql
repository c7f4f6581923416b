SELECT t.country_region_code, t.territory_name, p.product_category_name,
       CAST(SUM(f.total_order_quantity) AS BIGINT) AS total_sales_quantity
FROM fact_sales f
JOIN dim_product p ON f.product_id = p.product_id
JOIN dim_territory t ON f.territory_id = t.territory_id
GROUP BY 1, 2, 3
