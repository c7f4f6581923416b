WITH r AS (
  SELECT t.territory_group, d.fiscal_year, CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS revenue
  FROM fact_sales f
  JOIN dim_territory t ON f.territory_id = t.territory_id
  JOIN dim_date d ON f.order_date = d.date
  GROUP BY 1, 2
)
SELECT a.territory_group, a.fiscal_year, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM r a LEFT JOIN r b ON a.territory_group = b.territory_group AND b.fiscal_year = a.fiscal_year - 1
