-- uses: order_lines
SELECT customer_id, COUNT(*) AS amountoforders,
       CAST(COALESCE(SUM(spend), 0) AS DECIMAL(38,4)) AS totalpurchaseamount
FROM (SELECT customer_id, order_date, SUM(product_quantity * product_listprice) AS spend
      FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id, order_date)
GROUP BY customer_id
