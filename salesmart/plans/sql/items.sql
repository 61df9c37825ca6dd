SELECT DISTINCT source, order_id, product_productid AS id FROM order_lines WHERE product_productid IS NOT NULL
