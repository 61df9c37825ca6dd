SELECT source, CAST(order_date AS DATE) AS ordered, CAST(shipping_date AS DATE) AS shipped, product_quantity * product_listprice AS amount
FROM order_lines WHERE product_productid IS NOT NULL
