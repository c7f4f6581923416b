WITH tcs AS (
  SELECT t.country_region_code, t.territory_name, p.product_category_name,
         SUM(f.total_order_quantity) AS q
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_territory t ON f.territory_id = t.territory_id
  GROUP BY 1, 2, 3
)
SELECT country_region_code, territory_name,
       CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Accessories'), 0) AS BIGINT) AS accessories,
       CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Bikes'), 0) AS BIGINT) AS bikes,
       CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Clothing'), 0) AS BIGINT) AS clothing,
       CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Components'), 0) AS BIGINT) AS components
FROM tcs GROUP BY 1, 2
