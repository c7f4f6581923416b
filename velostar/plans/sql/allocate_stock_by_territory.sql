WITH latest AS (
    SELECT max(order_date) AS day FROM fact_sales WHERE order_date IN (SELECT date FROM dim_date)
), demand AS (
    SELECT f.product_id, f.territory_id, sum(f.total_order_quantity)::bigint AS demand_units
    FROM fact_sales f JOIN dim_territory t ON t.territory_id = f.territory_id, latest
    WHERE f.order_date > latest.day - INTERVAL 12 MONTH AND f.order_date <= latest.day
    GROUP BY ALL HAVING sum(f.total_order_quantity) > 0
), shares AS (
    SELECT p.product_id, d.territory_id, d.demand_units, p.inventory_quantity::hugeint AS stock,
        sum(d.demand_units) OVER (PARTITION BY p.product_id)::hugeint AS total
    FROM dim_product p LEFT JOIN demand d ON d.product_id = p.product_id
    WHERE p.inventory_quantity > 0
), divided AS (
    -- Exact shares of the stock, rounded down; units left over go to the largest remainders.
    SELECT *, stock * demand_units // total AS whole, row_number() OVER (
        PARTITION BY product_id ORDER BY stock * demand_units % total DESC, territory_id) AS place
    FROM shares
)
SELECT product_id, territory_id, coalesce(demand_units, 0) AS demand_units,
    CASE WHEN total IS NULL THEN stock
         WHEN place <= stock - sum(whole) OVER (PARTITION BY product_id) THEN whole + 1
         ELSE whole END::bigint AS allocated_units
FROM divided
