WITH r AS (
  SELECT p.product_id, CAST(COALESCE(SUM(f.total_sales), 0) AS DECIMAL(38,4)) AS total_revenue
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1
), c AS (
  SELECT *, SUM(total_revenue) OVER (ORDER BY total_revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS run,
         SUM(total_revenue) OVER () AS tot,
         ROW_NUMBER() OVER (ORDER BY total_revenue DESC, product_id) AS pos
  FROM r
), s AS (
  SELECT product_id, total_revenue, pos, CASE WHEN tot > 0 THEN CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) END AS cumulative_share FROM c
)
SELECT product_id, total_revenue, cumulative_share,
       CASE WHEN cumulative_share IS NULL THEN 'C' WHEN pos = 1 OR cumulative_share <= 0.80 THEN 'A'
            WHEN cumulative_share <= 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
