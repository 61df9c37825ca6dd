-- uses: order_lines, products
SELECT l.order_id, list_sort(list(DISTINCT p.product_name) FILTER (WHERE p.product_name IS NOT NULL)) AS items
FROM order_lines l JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
GROUP BY l.order_id
