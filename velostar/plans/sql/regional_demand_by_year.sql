WITH u AS (
  SELECT t.country_region_code, t.territory_name, p.product_category_name, d.year,
         CAST(SUM(f.total_order_quantity) AS BIGINT) AS units
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_territory t ON f.territory_id = t.territory_id
  JOIN dim_date d ON f.order_date = d.date
  GROUP BY 1, 2, 3, 4
)
SELECT a.*, b.units AS prior_year_units,
       CASE WHEN b.units > 0 THEN CAST(a.units - b.units AS DOUBLE) / b.units END AS yoy_growth
FROM u a LEFT JOIN u b
  ON a.country_region_code = b.country_region_code AND a.territory_name = b.territory_name
 AND a.product_category_name IS NOT DISTINCT FROM b.product_category_name AND b.year = a.year - 1
