SELECT MAX(d.date) AS latest_date
FROM fact_sales f JOIN dim_date d ON f.order_date = d.date
