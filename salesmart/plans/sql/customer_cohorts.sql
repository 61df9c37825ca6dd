-- uses: order_lines, customer_lines
SELECT source, cohort, quarters_later, customers, customers / first_value(customers) OVER (PARTITION BY source, cohort ORDER BY quarters_later) AS retention, revenue
FROM (
  SELECT source, cohort, CAST(datediff('quarter', cohort, quarter) AS INTEGER) AS quarters_later, count(DISTINCT customer) AS customers, sum(amount) AS revenue
  FROM (
    SELECT source, customer, amount, CAST(date_trunc('quarter', order_date) AS DATE) AS quarter,
           min(CAST(date_trunc('quarter', order_date) AS DATE)) OVER (PARTITION BY source, customer) AS cohort
    FROM customer_lines WHERE customer IS NOT NULL
  ) GROUP BY ALL
)
