WITH tcs AS (
  SELECT t.country_region_code, p.product_category_name, SUM(f.total_order_quantity) AS q
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_territory t ON f.territory_id = t.territory_id
  GROUP BY 1, 2
), c AS (
  SELECT *, SUM(q) OVER (PARTITION BY country_region_code) AS cu FROM tcs
)
SELECT country_region_code, product_category_name, CAST(q AS BIGINT) AS units,
       CAST(cu AS BIGINT) AS country_units,
       CASE WHEN cu <> 0 THEN CAST(q AS DOUBLE) / CAST(cu AS DOUBLE) END AS unit_share
FROM c
