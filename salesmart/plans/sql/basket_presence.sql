-- uses: order_lines, products
SELECT DISTINCT l.order_id, p.product_name, TRUE AS present
FROM order_lines l JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
WHERE p.product_name IS NOT NULL
