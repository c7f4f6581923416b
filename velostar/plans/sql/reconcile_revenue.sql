-- Every line with the number of its header's copies and with what it lacks.
WITH lines AS (
    SELECT d.order_qty AS units, d.unit_price * d.order_qty AS revenue, h.copies, h.order_day, d.product_id,
        c.customer_id, c.territory_id, range(0, CASE WHEN c.customer_id IS NULL THEN 0 ELSE h.copies END) AS times
    FROM sales_order_detail d
    LEFT JOIN (SELECT sales_order_id, any_value(customer_id) AS customer_id, count(*) AS copies,
                      max(order_date)::date AS order_day
               FROM sales_order_header GROUP BY ALL) h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN sales_customer c ON c.customer_id = h.customer_id
), fact AS (
    SELECT *, unnest(times) AS nth FROM lines
), ranked AS (
    SELECT order_qty AS units, unit_price * order_qty AS revenue, row_number() OVER (
        PARTITION BY sales_order_detail_id
        ORDER BY modified_date DESC, order_qty DESC NULLS LAST, sales_order_id DESC,
                 carrier_tracking_number DESC NULLS LAST, product_id DESC NULLS LAST,
                 unit_price DESC NULLS LAST, unit_price_discount DESC) AS place
    FROM sales_order_detail
), stages AS (
    SELECT 'source' AS stage, units, revenue FROM lines
    UNION ALL SELECT 'superseded', units, revenue FROM ranked WHERE place > 1
    UNION ALL SELECT 'no_header', units, revenue FROM lines WHERE copies IS NULL
    UNION ALL SELECT 'no_customer', units, revenue FROM lines WHERE copies IS NOT NULL AND customer_id IS NULL
    UNION ALL SELECT 'repeated_header', units, revenue FROM fact WHERE nth > 0
    UNION ALL SELECT 'fact', units, revenue FROM fact
    UNION ALL SELECT 'no_product', units, revenue FROM fact
              WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL SELECT 'no_territory', units, revenue FROM fact
              WHERE territory_id IS NULL OR territory_id NOT IN (SELECT territory_id FROM dim_territory)
    UNION ALL SELECT 'no_date', units, revenue FROM fact
              WHERE order_day IS NULL OR order_day NOT IN (SELECT date FROM dim_date)
)
SELECT name AS stage, count(s.stage) AS lines, coalesce(sum(units), 0)::bigint AS units,
    coalesce(sum(revenue), 0)::decimal(38, 4) AS revenue
FROM unnest(['source', 'superseded', 'no_header', 'no_customer', 'repeated_header', 'fact', 'no_product',
             'no_territory', 'no_date']) AS names(name)
LEFT JOIN stages s ON s.stage = name
GROUP BY name
