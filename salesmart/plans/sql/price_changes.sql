-- uses: order_lines
SELECT source, product_productid, CAST(year(order_date) AS INTEGER) AS year,
       COUNT(DISTINCT product_listprice) AS prices, MIN(product_listprice) AS price_min,
       MAX(product_listprice) AS price_max, COUNT(*) AS lines
FROM order_lines
WHERE product_productid IS NOT NULL AND product_listprice IS NOT NULL AND order_date IS NOT NULL
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT product_listprice) > 1
