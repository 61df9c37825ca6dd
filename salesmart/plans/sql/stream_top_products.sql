-- uses: order_lines, products, sales_lines
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, total_value DESC NULLS LAST,
                                        product_name ASC NULLS LAST) AS INTEGER) AS rank,
       product_name, total_quantity, total_value
FROM (SELECT product_name, total_quantity, total_value,
             row_number() OVER (PARTITION BY product_name
                                ORDER BY total_quantity DESC NULLS LAST, total_value DESC NULLS LAST) AS n
      FROM sales_lines) WHERE n = 1
ORDER BY rank LIMIT 10
