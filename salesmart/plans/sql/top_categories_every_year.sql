-- uses: order_lines, products, sales_lines
SELECT year, rank, product_category, lines,
       CAST(lines AS DOUBLE) / SUM(lines) OVER (PARTITION BY year) AS share
FROM (SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY COUNT(*) DESC, product_category)
                        AS INTEGER) AS rank,
             product_category, COUNT(*) AS lines
      FROM sales_lines WHERE product_category IS NOT NULL AND year IS NOT NULL
      GROUP BY year, product_category)
WHERE rank <= 10
