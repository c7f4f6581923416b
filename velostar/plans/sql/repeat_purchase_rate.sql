WITH o AS (SELECT customer_id, COUNT(DISTINCT sales_order_id) AS n FROM sales_order_header GROUP BY 1),
per AS (
  SELECT t.territory_id, t.territory_name, COUNT(*) AS customers, COUNT(*) FILTER (WHERE o.n >= 2) AS repeat_customers
  FROM o JOIN sales_customer c ON o.customer_id = c.customer_id
  JOIN dim_territory t ON c.territory_id = t.territory_id
  GROUP BY 1, 2
)
SELECT *, CAST(repeat_customers AS DOUBLE) / customers AS repeat_rate FROM per
