WITH per AS (
  SELECT t.country_region_code, c.store_id,
         CAST(COALESCE(SUM(d.unit_price * d.order_qty), 0) AS DECIMAL(38,4)) AS revenue,
         COUNT(DISTINCT c.customer_id) AS customers
  FROM sales_order_detail d
  JOIN sales_order_header h ON d.sales_order_id = h.sales_order_id
  JOIN sales_customer c ON h.customer_id = c.customer_id
  JOIN dim_territory t ON c.territory_id = t.territory_id
  WHERE c.store_id IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY country_region_code ORDER BY revenue DESC, store_id) AS INTEGER) AS store_rank
  FROM per
)
SELECT * FROM r WHERE store_rank <= 10
