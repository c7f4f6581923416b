SELECT f.sales_order_detail_id, f.sales_order_id, f.product_id, f.territory_id, f.order_date, f.unit_price,
       p.standard_cost, CAST((f.unit_price - p.standard_cost) * f.total_order_quantity AS DECIMAL(38,4)) AS line_margin
FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id
