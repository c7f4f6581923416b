WITH per AS (
  SELECT product_id, CAST(COALESCE(SUM(order_qty) FILTER (WHERE order_qty > 0), 0) AS BIGINT) AS sold_units,
         CAST(COALESCE(SUM(-order_qty) FILTER (WHERE order_qty < 0), 0) AS BIGINT) AS returned_units,
         COUNT(*) FILTER (WHERE order_qty = 0) AS zero_qty_lines
  FROM sales_order_detail WHERE product_id IS NOT NULL AND order_qty IS NOT NULL GROUP BY 1
)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate FROM per
