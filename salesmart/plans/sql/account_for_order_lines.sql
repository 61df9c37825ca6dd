SELECT source, outcome, count(*) AS source_rows, coalesce(sum(units), 0) AS units, sum(fact_lines) AS fact_lines
FROM (
  SELECT 'AW' AS source, CASE WHEN n IS NULL THEN 'no_order' ELSE 'loaded' END AS outcome, OrderQty AS units, coalesce(n, 0) AS fact_lines
  FROM aw_order_detail LEFT JOIN (SELECT SalesOrderID, count(*) AS n FROM aw_order_header GROUP BY ALL) USING (SalesOrderID)
  UNION ALL
  SELECT 'AW', 'no_lines', 0, 1 FROM aw_order_header WHERE SalesOrderID NOT IN (SELECT SalesOrderID FROM aw_order_detail)
  UNION ALL
  SELECT 'NW', CASE WHEN n IS NULL THEN 'no_order' ELSE 'loaded' END, Quantity, coalesce(n, 0)
  FROM nw_order_details LEFT JOIN (SELECT OrderID, count(*) AS n FROM nw_orders GROUP BY ALL) USING (OrderID)
  UNION ALL
  SELECT 'NW', 'no_lines', 0, 1 FROM nw_orders WHERE OrderID NOT IN (SELECT OrderID FROM nw_order_details)
  UNION ALL
  SELECT 'AC', 'no_lines', 0, 0 FROM ac_sales_order WHERE id NOT IN (SELECT id FROM ac_sales_order_item)
  UNION ALL
  SELECT 'AC', outcome, quantity, CASE WHEN outcome = 'loaded' THEN n ELSE 0 END
  FROM (
    SELECT quantity, n, CASE
      WHEN n IS NULL THEN 'no_order'
      WHEN prod_id IS NULL OR prod_id NOT IN (SELECT id FROM ac_product) THEN 'unknown_product'
      WHEN try_strptime(order_date, '%d-%b-%Y %I:%M:%S %p') IS NULL THEN 'bad_order_date'
      WHEN ship_date IS NOT NULL AND try_strptime(ship_date, '%d-%b-%Y %I:%M:%S %p') IS NULL THEN 'bad_ship_date'
      ELSE 'loaded' END AS outcome
    FROM ac_sales_order_item LEFT JOIN (SELECT id, min(order_date) AS order_date, count(*) AS n FROM ac_sales_order GROUP BY id) USING (id)
  )
) GROUP BY ALL
