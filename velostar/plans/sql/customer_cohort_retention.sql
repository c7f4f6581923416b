WITH a AS (
  SELECT DISTINCT h.customer_id, year(h.order_date) * 4 + quarter(h.order_date) - 1 AS qi
  FROM (SELECT DISTINCT * FROM sales_order_header) h
  WHERE h.order_date IS NOT NULL AND h.customer_id IN (SELECT customer_id FROM sales_customer)
), f AS (SELECT customer_id, MIN(qi) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, COUNT(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.cohort // 4 AS INTEGER) AS cohort_year, CAST(f.cohort % 4 + 1 AS INTEGER) AS cohort_quarter,
       CAST(a.qi - f.cohort AS INTEGER) AS quarters_since, sz.cohort_size,
       COUNT(DISTINCT a.customer_id) AS active_customers
FROM a JOIN f ON a.customer_id = f.customer_id JOIN sz ON sz.cohort = f.cohort
GROUP BY 1, 2, 3, 4
