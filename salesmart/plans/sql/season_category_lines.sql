-- uses: order_lines, products
SELECT l.order_id, l.source, l.order_date, l.product_quantity, p.product_source, p.product_category
FROM order_lines l JOIN products p ON p.product_productid = l.product_productid
