WITH product AS (
    SELECT product_id, standard_cost, trim(product_subcategory_name) AS product_subcategory_name,
        CASE WHEN lower(trim(product_category_name)) IN ('accessories', 'bikes', 'clothing', 'components', 'outlet')
             THEN upper(trim(product_category_name)[1]) || lower(trim(product_category_name)[2:])
             ELSE trim(product_category_name) END AS product_category_name
    FROM dim_product
), customers AS (
    SELECT DISTINCT sales_order_id, customer_id FROM sales_order_header
)
SELECT (2 - grouping(country_region_code) - grouping(f.territory_id))::int AS place_level,
    (2 - grouping(product_category_name) - grouping(product_subcategory_name))::int AS product_level,
    (2 - grouping(year) - grouping(quarter))::int AS time_level,
    country_region_code, f.territory_id, product_category_name, product_subcategory_name, year, quarter,
    coalesce(sum(total_order_quantity), 0)::bigint AS units,
    coalesce(sum(total_sales), 0)::decimal(38,4) AS revenue,
    coalesce(sum((unit_price - standard_cost) * total_order_quantity), 0)::decimal(38,4) AS margin,
    count(DISTINCT f.sales_order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM fact_sales f
JOIN customers c ON c.sales_order_id = f.sales_order_id
JOIN product p ON p.product_id = f.product_id
JOIN dim_territory t ON t.territory_id = f.territory_id
JOIN dim_date d ON d.date = f.order_date
GROUP BY ROLLUP (country_region_code, f.territory_id), ROLLUP (product_category_name, product_subcategory_name),
    ROLLUP (year, quarter)
HAVING count(*) > 0
