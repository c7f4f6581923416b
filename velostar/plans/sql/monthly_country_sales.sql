WITH owners AS (SELECT DISTINCT sales_order_id, customer_id FROM sales_order_header)
SELECT t.country_region_code, d.year, d.month,
       CAST(SUM(f.total_sales) AS DECIMAL(38,4)) AS revenue,
       CAST(SUM(f.total_order_quantity) AS BIGINT) AS units,
       COUNT(DISTINCT o.customer_id) AS customers
FROM fact_sales f
JOIN dim_territory t ON f.territory_id = t.territory_id
JOIN dim_date d ON f.order_date = d.date
JOIN owners o ON f.sales_order_id = o.sales_order_id
GROUP BY 1, 2, 3
