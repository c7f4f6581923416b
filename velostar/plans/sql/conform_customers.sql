SELECT c.customer_id, c.store_id,
       CASE WHEN c.territory_id IN (SELECT territory_id FROM dim_territory) THEN c.territory_id END AS territory_id,
       COALESCE(c.territory_id IN (SELECT territory_id FROM dim_territory), false) AS territory_known,
       upper(trim(c.account_number)) AS account_number, c.modified_date
FROM sales_customer c
