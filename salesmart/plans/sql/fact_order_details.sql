-- uses: order_lines
SELECT * FROM order_lines
