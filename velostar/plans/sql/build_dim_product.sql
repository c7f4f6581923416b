SELECT product_id, trim(product_name) AS product_name,
       CASE lower(trim(product_category_name))
         WHEN 'accessories' THEN 'Accessories' WHEN 'bikes' THEN 'Bikes' WHEN 'clothing' THEN 'Clothing'
         WHEN 'components' THEN 'Components' WHEN 'outlet' THEN 'Outlet'
         ELSE trim(product_category_name) END AS product_category_name,
       trim(product_subcategory_name) AS product_subcategory_name, standard_cost, inventory_quantity
FROM dim_product
