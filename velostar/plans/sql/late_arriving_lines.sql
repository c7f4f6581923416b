WITH h AS (SELECT DISTINCT * FROM sales_order_header WHERE order_date IS NOT NULL),
r AS (
  SELECT year(h.order_date) AS y, month(h.order_date) AS m,
         epoch(d.modified_date) - epoch(h.order_date) AS lag_s
  FROM sales_order_detail d JOIN h ON d.sales_order_id = h.sales_order_id
)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE lag_s > 30 * 86400) AS late_lines,
       CAST(floor(MAX(lag_s) / 86400) AS INTEGER) AS max_lag_days
FROM r GROUP BY 1, 2
