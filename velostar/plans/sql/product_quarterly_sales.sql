WITH q AS (
  SELECT p.product_id, p.product_name, p.product_category_name, d.year AS sales_year,
         d.quarter AS sales_quarter,
         CAST(SUM(f.total_order_quantity) AS BIGINT) AS quarterly_units,
         CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS quarterly_revenue,
         COUNT(DISTINCT f.sales_order_id) AS quarterly_orders
  FROM fact_sales f
  JOIN dim_date d ON f.order_date = d.date
  JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2, 3, 4, 5
)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY sales_year DESC, sales_quarter DESC) AS INTEGER)
          AS quarter_rank
FROM q
