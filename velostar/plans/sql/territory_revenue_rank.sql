WITH r AS (
  SELECT t.territory_id, t.territory_name, t.country_region_code,
         CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS revenue
  FROM fact_sales f JOIN dim_territory t ON f.territory_id = t.territory_id
  GROUP BY 1, 2, 3
)
SELECT *, CAST(RANK() OVER (PARTITION BY country_region_code ORDER BY revenue DESC NULLS LAST) AS INTEGER)
       AS revenue_rank
FROM r
