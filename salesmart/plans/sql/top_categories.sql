-- uses: order_lines, products, sales_lines
SELECT rank, product_category, lines, CAST(lines AS DOUBLE) / SUM(lines) OVER () AS share
FROM (SELECT CAST(row_number() OVER (ORDER BY COUNT(*) DESC, product_category) AS INTEGER) AS rank,
             product_category, COUNT(*) AS lines
      FROM sales_lines WHERE product_category IS NOT NULL GROUP BY product_category
      ORDER BY rank LIMIT 10)
