WITH u AS (
  SELECT product_id, CAST(COALESCE(SUM(order_qty) FILTER (WHERE order_qty > 0), 0) AS BIGINT) AS estimated_units
  FROM sales_order_detail WHERE product_id IS NOT NULL GROUP BY 1
), r AS (SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY estimated_units DESC, product_id) AS INTEGER) AS rank FROM u)
SELECT * FROM r WHERE rank <= 20 OR estimated_units > 0.005 * (SELECT SUM(estimated_units) FROM u)
