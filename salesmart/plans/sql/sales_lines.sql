-- uses: order_lines, products
-- Per fact line (without its row key): product name and category, all-time quantity of its id.
SELECT l.order_id, l.source, p.product_name, p.product_category, t.total_quantity,
       CAST(t.total_quantity * l.product_listprice AS DECIMAL(38,4)) AS total_value,
       CAST(year(l.order_date) AS INTEGER) AS year
FROM order_lines l
LEFT JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
LEFT JOIN (SELECT product_productid, COALESCE(SUM(product_quantity), 0) AS total_quantity
           FROM order_lines WHERE product_productid IS NOT NULL GROUP BY 1) t
       ON t.product_productid = l.product_productid
