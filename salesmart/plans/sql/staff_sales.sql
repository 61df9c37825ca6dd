-- uses: order_lines, customer_lines, staff
SELECT *, CAST(rank() OVER (PARTITION BY source, year ORDER BY revenue DESC) AS INTEGER) AS sales_rank
FROM (
  SELECT s.source, employeeid, CAST(year(order_date) AS INTEGER) AS year, title, city, country, count(DISTINCT order_id) AS orders,
         coalesce(sum(product_quantity), 0) AS units, sum(amount) AS revenue
  FROM customer_lines l JOIN staff s ON s.source = l.source AND s.employeeid = l.employee_employeeid GROUP BY ALL
)
