-- uses: order_lines, customer_lines, customers
SELECT source, customer_id, company_name, address, city, zip, phone, coalesce(orders, 0) AS orders,
       coalesce(units, 0) AS units, coalesce(revenue, 0) AS revenue
FROM customers FULL JOIN (
  SELECT source, customer AS customer_id, count(DISTINCT order_id) AS orders, sum(product_quantity) AS units, sum(amount) AS revenue
  FROM customer_lines WHERE customer IS NOT NULL GROUP BY ALL
) USING (source, customer_id)
