WITH per AS (
  SELECT d.sales_order_detail_id, COUNT(*) AS row_count,
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_order_detail x
                                WHERE x.sales_order_detail_id = d.sales_order_detail_id)) AS distinct_versions
  FROM sales_order_detail d GROUP BY 1 HAVING COUNT(*) >= 2
)
SELECT *, distinct_versions > 1 AS conflicting FROM per
