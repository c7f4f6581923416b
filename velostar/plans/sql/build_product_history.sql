-- Cost and stock at every instant with an update, then one row per run of equal values.
WITH valid AS (
    SELECT DISTINCT u.* FROM product_updates u JOIN dim_product p ON p.product_id = u.product_id
    WHERE u.inventory_quantity IS NULL OR u.inventory_quantity >= 0
), instants AS (
    SELECT product_id, NULL::timestamp AS t FROM dim_product
    UNION SELECT product_id, changed_at FROM valid
), states AS (
    SELECT i.product_id, i.t,
        coalesce((SELECT v.standard_cost FROM valid v
                  WHERE v.product_id = i.product_id AND v.changed_at <= i.t AND v.standard_cost IS NOT NULL
                  ORDER BY v.changed_at DESC, v.update_id DESC LIMIT 1), p.standard_cost) AS standard_cost,
        coalesce((SELECT v.inventory_quantity FROM valid v
                  WHERE v.product_id = i.product_id AND v.changed_at <= i.t AND v.inventory_quantity IS NOT NULL
                  ORDER BY v.changed_at DESC, v.update_id DESC LIMIT 1), p.inventory_quantity) AS inventory_quantity
    FROM instants i JOIN dim_product p ON p.product_id = i.product_id
), changed AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY product_id ORDER BY t NULLS FIRST)
    QUALIFY t IS NULL
        OR standard_cost IS DISTINCT FROM lag(standard_cost) OVER w
        OR inventory_quantity IS DISTINCT FROM lag(inventory_quantity) OVER w
)
SELECT product_id, t AS valid_from, lead(t) OVER w AS valid_to, lead(t) OVER w IS NULL AS is_current,
    standard_cost, inventory_quantity
FROM changed
WINDOW w AS (PARTITION BY product_id ORDER BY t NULLS FIRST)
