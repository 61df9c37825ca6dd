-- uses: order_lines
SELECT source, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       COUNT(*) AS lines, CAST(COALESCE(SUM(product_quantity), 0) AS BIGINT) AS units,
       CAST(COALESCE(SUM(product_quantity * product_listprice), 0) AS DECIMAL(38,4)) AS revenue
FROM order_lines WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
