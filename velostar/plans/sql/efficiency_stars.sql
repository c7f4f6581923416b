WITH v AS (
  SELECT p.product_id, p.product_name, p.product_category_name, p.inventory_quantity,
         CAST(SUM(f.total_order_quantity) AS BIGINT) AS vol
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY 1, 2, 3, 4
), m AS (
  SELECT CAST(SUM(vol) AS HUGEINT) AS vs, COUNT(vol) AS vc,
         CAST(SUM(inventory_quantity) AS HUGEINT) AS iv, COUNT(inventory_quantity) AS ic FROM v
)
SELECT v.product_name, v.product_category_name, v.vol AS total_volume_sold,
       CAST(((200 * m.vs + m.vc) // (2 * m.vc)) AS DOUBLE) / 100 AS benchmark_avg_volume,
       v.inventory_quantity,
       CAST(((200 * m.iv + m.ic) // (2 * m.ic)) AS DOUBLE) / 100 AS benchmark_avg_inventory,
       CASE WHEN v.vol * m.vc > m.vs AND v.inventory_quantity * m.ic < m.iv THEN 'Efficiency Star'
            WHEN v.vol * m.vc > m.vs AND v.inventory_quantity * m.ic > m.iv THEN 'Mass Market'
            WHEN v.vol * m.vc < m.vs AND v.inventory_quantity * m.ic < m.iv THEN 'Niche'
            WHEN v.vol * m.vc < m.vs AND v.inventory_quantity * m.ic > m.iv THEN 'Overstock'
       END AS product_classification
FROM v CROSS JOIN m
WHERE v.inventory_quantity IS NOT NULL AND product_classification = 'Efficiency Star'
ORDER BY v.vol DESC NULLS LAST, v.product_id
