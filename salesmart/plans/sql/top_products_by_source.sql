-- uses: order_lines, products
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, total_value DESC NULLS LAST,
                                        product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, total_quantity, total_value
FROM (SELECT p.product_name, t.total_quantity,
             CAST(t.total_quantity * l.product_listprice AS DECIMAL(38,4)) AS total_value,
             row_number() OVER (PARTITION BY p.product_name
                                ORDER BY t.total_quantity DESC NULLS LAST,
                                         t.total_quantity * l.product_listprice DESC NULLS LAST) AS n
      FROM order_lines l
      LEFT JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
      LEFT JOIN (SELECT source, product_productid, COALESCE(SUM(product_quantity), 0) AS total_quantity
                 FROM order_lines WHERE product_productid IS NOT NULL GROUP BY 1, 2) t
             ON t.product_productid = l.product_productid AND t.source = l.source) WHERE n = 1
ORDER BY rank LIMIT 10
