WITH b AS (SELECT MIN(CAST(order_date AS DATE)) AS lo, MAX(CAST(order_date AS DATE)) AS hi FROM sales_order_header),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
SELECT date AS date_key, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter FROM d
