WITH latest AS (
    SELECT max(order_date) AS day FROM fact_sales WHERE order_date IN (SELECT date FROM dim_date)
), sales AS (
    SELECT f.territory_id, f.product_id, coalesce(sum(f.total_order_quantity), 0)::hugeint AS units
    FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id
    JOIN dim_territory t ON t.territory_id = f.territory_id, latest
    WHERE f.order_date > latest.day - INTERVAL 12 MONTH AND f.order_date <= latest.day
    GROUP BY ALL
), products AS (
    SELECT product_id, sum(units)::hugeint AS sold FROM sales GROUP BY product_id HAVING sum(units) > 0
), territories AS (
    SELECT territory_id, sum(units)::hugeint AS sold FROM sales GROUP BY territory_id HAVING sum(units) > 0
), pairs AS (
    SELECT t.territory_id, p.product_id, coalesce(s.units, 0) AS units, p.sold * t.sold AS expected,
        (SELECT sum(units)::hugeint FROM sales) AS total
    FROM territories t CROSS JOIN products p
    LEFT JOIN sales s ON s.territory_id = t.territory_id AND s.product_id = p.product_id
)
SELECT territory_id, product_id, units::bigint AS units, expected::double / total::double AS expected_units,
    row_number() OVER (PARTITION BY territory_id ORDER BY expected - units * total DESC, product_id)::int AS rank
FROM pairs
WHERE expected > units * total
QUALIFY rank <= 10
