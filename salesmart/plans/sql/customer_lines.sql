SELECT *, CASE WHEN source = 'NW' THEN upper(trim(customer_id)) ELSE customer_id END AS customer,
       coalesce(product_quantity * product_listprice, 0) AS amount
FROM order_lines
