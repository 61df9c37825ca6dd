-- uses: order_lines, products, sales_lines
SELECT year, rank, product_name, total_quantity, total_value FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY total_quantity DESC NULLS LAST,
                    total_value DESC NULLS LAST, product_name ASC NULLS LAST) AS INTEGER) AS rank,
         product_name, total_quantity, total_value
  FROM (SELECT year, product_name, total_quantity, total_value,
               row_number() OVER (PARTITION BY year, product_name
                                  ORDER BY total_quantity DESC NULLS LAST, total_value DESC NULLS LAST) AS n
        FROM sales_lines WHERE year IS NOT NULL) WHERE n = 1)
WHERE rank <= 10
