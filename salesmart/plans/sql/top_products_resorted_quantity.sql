-- uses: order_lines, products, sales_lines, top_products
SELECT CAST(row_number() OVER (ORDER BY total_quantity ASC NULLS LAST, rank) AS INTEGER) AS rank,
       product_name, total_quantity, total_value
FROM top_products
