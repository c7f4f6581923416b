WITH r AS (
  SELECT p.product_id, p.product_name, p.product_category_name, p.standard_cost,
         CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS total_revenue
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2, 3, 4
), m AS (
  SELECT SUM(standard_cost) AS cs, COUNT(standard_cost) AS cc,
         SUM(total_revenue) AS rs, COUNT(total_revenue) AS rc FROM r
)
SELECT r.* FROM r CROSS JOIN m
WHERE r.standard_cost * m.cc > m.cs AND r.total_revenue * m.rc < m.rs
