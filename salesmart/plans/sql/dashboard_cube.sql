-- uses: order_lines, products, customer_lines, staff
SELECT concat_ws(',', CASE WHEN grouping(year) = 0 THEN 'year' END, CASE WHEN grouping(source) = 0 THEN 'source' END,
                 CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END) AS level,
       year, source, category, country, count(DISTINCT (source_, order_id)) AS orders, coalesce(sum(product_quantity), 0) AS units, sum(amount) AS revenue
FROM (
  SELECT CAST(year(order_date) AS INTEGER) AS year, l.source, l.source AS source_, product_category AS category, country, order_id, l.product_quantity, amount
  FROM customer_lines l LEFT JOIN products p ON p.product_source = l.source AND p.product_productid = l.product_productid
    LEFT JOIN staff s ON s.source = l.source AND s.employeeid = l.employee_employeeid
) GROUP BY CUBE (year, source, category, country)
