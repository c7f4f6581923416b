SELECT sales_order_detail_id, sales_order_id, carrier_tracking_number, order_qty, product_id, unit_price,
       unit_price_discount, modified_date
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY sales_order_detail_id
                               ORDER BY modified_date DESC, order_qty DESC NULLS LAST, sales_order_id DESC,
                                        carrier_tracking_number DESC NULLS LAST, product_id DESC NULLS LAST,
                                        unit_price DESC NULLS LAST, unit_price_discount DESC) AS rn
  FROM sales_order_detail
) WHERE rn = 1
