-- uses: order_lines, products, sales_lines
SELECT s.product_name, s.year, CAST(SUM(s.total_quantity) AS BIGINT) AS bar_height,
       CAST(COALESCE(SUM(s.qty), 0) AS BIGINT) AS quantity
FROM (SELECT p.product_name, CAST(year(l.order_date) AS INTEGER) AS year, l.product_quantity AS qty,
             t.total_quantity
      FROM order_lines l
      JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
      LEFT JOIN (SELECT product_productid, COALESCE(SUM(product_quantity), 0) AS total_quantity
                 FROM order_lines WHERE product_productid IS NOT NULL GROUP BY 1) t
             ON t.product_productid = l.product_productid
      WHERE p.product_name IS NOT NULL) s
GROUP BY s.product_name, s.year
