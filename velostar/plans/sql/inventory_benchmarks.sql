WITH v AS (
  SELECT p.product_id, p.inventory_quantity, SUM(f.total_order_quantity) AS vol
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT AVG(CAST(vol AS DOUBLE)) AS avg_global_volume,
       AVG(CAST(inventory_quantity AS DOUBLE)) AS avg_global_inventory
FROM v
