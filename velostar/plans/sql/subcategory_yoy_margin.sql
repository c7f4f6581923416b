WITH m AS (
  SELECT p.product_subcategory_name, d.year,
         CAST(SUM((f.unit_price - p.standard_cost) * f.total_order_quantity) AS DECIMAL(38,4)) AS margin
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id JOIN dim_date d ON f.order_date = d.date
  GROUP BY 1, 2
)
SELECT a.product_subcategory_name, a.year, a.margin, b.margin AS prior_year_margin,
       CASE WHEN b.margin IS NULL OR b.margin = 0 THEN NULL
            WHEN b.margin < 0 AND a.margin > 0 THEN CAST(a.margin - b.margin AS DOUBLE) / ABS(CAST(b.margin AS DOUBLE))
            ELSE CAST(a.margin - b.margin AS DOUBLE) / CAST(b.margin AS DOUBLE) END AS margin_growth_rate
FROM m a LEFT JOIN m b ON a.product_subcategory_name IS NOT DISTINCT FROM b.product_subcategory_name AND b.year = a.year - 1
