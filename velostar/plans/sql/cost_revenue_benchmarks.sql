WITH r AS (
  SELECT p.product_id, p.standard_cost, SUM(f.total_sales) AS rev
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT AVG(CAST(standard_cost AS DOUBLE)) AS avg_cost, AVG(CAST(rev AS DOUBLE)) AS avg_revenue FROM r
