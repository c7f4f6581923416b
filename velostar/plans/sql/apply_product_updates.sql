WITH u AS (
  SELECT DISTINCT * FROM product_updates
  WHERE product_id IN (SELECT product_id FROM dim_product) AND (inventory_quantity IS NULL OR inventory_quantity >= 0)
), c AS (
  SELECT product_id, arg_max(standard_cost, (changed_at, update_id)) AS cost
  FROM u WHERE standard_cost IS NOT NULL GROUP BY 1
), i AS (
  SELECT product_id, arg_max(inventory_quantity, (changed_at, update_id)) AS inv
  FROM u WHERE inventory_quantity IS NOT NULL GROUP BY 1
), l AS (SELECT product_id, MAX(changed_at) AS last_changed_at FROM u GROUP BY 1)
SELECT p.product_id, COALESCE(c.cost, p.standard_cost) AS standard_cost,
       COALESCE(i.inv, p.inventory_quantity) AS inventory_quantity, l.last_changed_at
FROM dim_product p LEFT JOIN c ON p.product_id = c.product_id LEFT JOIN i ON p.product_id = i.product_id
LEFT JOIN l ON p.product_id = l.product_id
