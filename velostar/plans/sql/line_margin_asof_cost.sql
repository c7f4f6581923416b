WITH lines AS (
  SELECT d.sales_order_detail_id, d.sales_order_id, d.product_id, h.order_date, d.order_qty, d.unit_price
  FROM (SELECT DISTINCT * FROM sales_order_detail) d
  JOIN (SELECT DISTINCT * FROM sales_order_header) h ON d.sales_order_id = h.sales_order_id
  WHERE d.product_id IS NOT NULL AND h.order_date IS NOT NULL
), ups AS (SELECT DISTINCT product_id, changed_at, update_id, standard_cost FROM product_updates WHERE standard_cost IS NOT NULL),
costed AS (
  SELECT l.*, COALESCE(
           (SELECT arg_max(u.standard_cost, (u.changed_at, u.update_id)) FROM ups u
            WHERE u.product_id = l.product_id AND u.changed_at <= l.order_date),
           (SELECT p.standard_cost FROM dim_product p WHERE p.product_id = l.product_id)) AS cost_at_order
  FROM lines l
)
SELECT *, CAST((unit_price - cost_at_order) * order_qty AS DECIMAL(38,4)) AS margin FROM costed
