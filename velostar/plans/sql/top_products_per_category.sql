WITH r AS (
  SELECT p.product_id, p.product_name, p.product_category_name, CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS total_revenue
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2, 3
), k AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_category_name ORDER BY total_revenue DESC, product_id) AS INTEGER) AS revenue_rank
  FROM r WHERE product_category_name IS NOT NULL AND total_revenue IS NOT NULL
)
SELECT product_category_name, revenue_rank, product_id, product_name, total_revenue FROM k WHERE revenue_rank <= 5
