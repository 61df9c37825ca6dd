-- uses: order_lines
SELECT DISTINCT CAST(year(order_date) AS INTEGER) AS year FROM order_lines
