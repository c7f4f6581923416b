WITH counts AS (
    SELECT u.product_id, u.changed_at AS counted_at, arg_max(u.inventory_quantity, u.update_id) AS counted_stock
    FROM product_updates u JOIN dim_product p ON p.product_id = u.product_id
    WHERE u.inventory_quantity >= 0
    GROUP BY ALL
), lines AS (
    SELECT * FROM sales_order_detail
    QUALIFY row_number() OVER (
        PARTITION BY sales_order_detail_id
        ORDER BY modified_date DESC, order_qty DESC NULLS LAST, sales_order_id DESC,
            carrier_tracking_number DESC NULLS LAST, product_id DESC NULLS LAST,
            unit_price DESC NULLS LAST, unit_price_discount DESC) = 1
), sales AS (
    SELECT l.product_id, h.order_date, coalesce(l.order_qty, 0) AS units,
        (SELECT max(c.counted_at) FROM counts c
         WHERE c.product_id = l.product_id AND c.counted_at < h.order_date) AS counted_at
    FROM lines l JOIN (SELECT DISTINCT sales_order_id, order_date FROM sales_order_header) h
        ON h.sales_order_id = l.sales_order_id
    WHERE h.order_date::date IN (SELECT date FROM dim_date)
), running AS (
    SELECT *, sum(units) OVER (PARTITION BY product_id, counted_at ORDER BY order_date) AS so_far FROM sales
)
SELECT c.product_id, c.counted_at, c.counted_stock, coalesce(sum(r.units), 0)::bigint AS units_sold,
    CASE WHEN c.counted_stock = 0 THEN c.counted_at
         ELSE min(r.order_date) FILTER (r.so_far >= c.counted_stock) END AS sold_out_at,
    greatest(coalesce(sum(r.units), 0) - c.counted_stock, 0)::bigint AS short_units
FROM counts c LEFT JOIN running r ON r.product_id = c.product_id AND r.counted_at = c.counted_at
GROUP BY c.product_id, c.counted_at, c.counted_stock
