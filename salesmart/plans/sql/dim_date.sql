-- uses: order_lines
SELECT d AS DATE_date, CAST(year(d) AS INTEGER) AS DATE_year_nr, CAST(month(d) AS INTEGER) AS DATE_month_nr,
       CAST(day(d) AS INTEGER) AS DATE_day_nr
FROM (SELECT CAST(order_date AS DATE) AS d FROM order_lines WHERE order_date IS NOT NULL
      UNION SELECT CAST(shipping_date AS DATE) FROM order_lines WHERE shipping_date IS NOT NULL)
