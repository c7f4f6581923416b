WITH tcs AS (
  SELECT t.country_region_code, t.territory_name, p.product_category_name,
         SUM(f.total_order_quantity) AS q
  FROM fact_sales f
  JOIN dim_product p ON f.product_id = p.product_id
  JOIN dim_territory t ON f.territory_id = t.territory_id
  GROUP BY 1, 2, 3
), piv AS (
  SELECT country_region_code, territory_name,
         CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Accessories'), 0) AS BIGINT) AS accessories,
         CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Bikes'), 0) AS BIGINT) AS bikes,
         CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Clothing'), 0) AS BIGINT) AS clothing,
         CAST(COALESCE(SUM(q) FILTER (WHERE product_category_name = 'Components'), 0) AS BIGINT) AS components
  FROM tcs GROUP BY 1, 2
), tot AS (
  SELECT *, accessories + bikes + clothing + components AS territory_total_quantity,
         CAST(SUM(accessories + bikes + clothing + components)
              OVER (PARTITION BY country_region_code) AS BIGINT) AS country_region_total_quantity
  FROM piv
), hund AS (
  SELECT *, CASE WHEN country_region_total_quantity <> 0 THEN
           (20000 * CAST(territory_total_quantity AS HUGEINT) + country_region_total_quantity)
           // (2 * CAST(country_region_total_quantity AS HUGEINT)) END AS h
  FROM tot
)
SELECT country_region_code, territory_name, accessories, bikes, clothing, components,
       territory_total_quantity, country_region_total_quantity,
       CAST(h // 100 AS VARCHAR) || '.' || lpad(CAST(h % 100 AS VARCHAR), 2, '0') || '%'
         AS territory_share_within_country
FROM hund
ORDER BY country_region_code, territory_total_quantity DESC, territory_name
