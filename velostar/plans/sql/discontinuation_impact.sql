WITH latest AS (
    SELECT max(order_date) AS day FROM fact_sales WHERE order_date IN (SELECT date FROM dim_date)
), sales AS (
    SELECT f.sales_order_id, f.product_id, f.total_sales,
        (SELECT any_value(h.customer_id) FROM sales_order_header h WHERE h.sales_order_id = f.sales_order_id)
            AS customer_id
    FROM fact_sales f, latest
    WHERE f.order_date > latest.day - INTERVAL 12 MONTH AND f.order_date <= latest.day
), revenue AS (
    SELECT p.product_id, p.standard_cost, sum(f.total_sales) AS total
    FROM fact_sales f JOIN dim_product p ON p.product_id = f.product_id GROUP BY ALL
), listed AS (
    SELECT product_id FROM revenue, (SELECT sum(standard_cost) AS cost, count(standard_cost) AS costs,
                                            sum(total) AS earned, count(total) AS earners FROM revenue) m
    WHERE standard_cost * costs > cost AND total * earners < earned
)
SELECT l.product_id,
    (SELECT count(DISTINCT s.sales_order_id) FROM sales s WHERE s.product_id = l.product_id) AS orders,
    (SELECT coalesce(sum(s.total_sales), 0) FROM sales s WHERE s.product_id = l.product_id)::decimal(38,4) AS own_revenue,
    (SELECT coalesce(sum(s.total_sales), 0) FROM sales s
     WHERE s.product_id IS DISTINCT FROM l.product_id AND s.sales_order_id IN (
         SELECT o.sales_order_id FROM sales o WHERE o.product_id = l.product_id))::decimal(38,4) AS companion_revenue,
    (SELECT count(*) FROM (SELECT customer_id FROM sales GROUP BY customer_id
                           HAVING count(DISTINCT coalesce(product_id, -1)) = 1 AND min(product_id) = l.product_id))
        AS exclusive_customers
FROM listed l
