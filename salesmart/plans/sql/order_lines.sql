-- The fact's order lines: AC lines with readable dates, NW and AW headers left-joined to lines.
SELECT o.id AS order_id, i.quantity AS product_quantity, p.unit_price AS product_listprice,
       try_strptime(o.order_date, '%d-%b-%Y %I:%M:%S %p') AS order_date,
       try_strptime(i.ship_date, '%d-%b-%Y %I:%M:%S %p') AS shipping_date,
       i.prod_id AS product_productid, o.sales_rep AS employee_employeeid,
       CAST(o.cust_id AS VARCHAR) AS customer_id, 'AC' AS source
FROM ac_sales_order o JOIN ac_sales_order_item i ON o.id = i.id JOIN ac_product p ON p.id = i.prod_id
WHERE try_strptime(o.order_date, '%d-%b-%Y %I:%M:%S %p') IS NOT NULL
  AND (i.ship_date IS NULL OR try_strptime(i.ship_date, '%d-%b-%Y %I:%M:%S %p') IS NOT NULL)
UNION ALL
SELECT o.OrderID, d.Quantity, d.UnitPrice, o.OrderDate, o.ShippedDate, d.ProductID, o.EmployeeID,
       o.CustomerID, 'NW'
FROM nw_orders o LEFT JOIN nw_order_details d ON o.OrderID = d.OrderID
UNION ALL
SELECT h.SalesOrderID, d.OrderQty, d.UnitPrice, h.OrderDate, h.ShipDate, d.ProductID, h.SalesPersonID,
       CAST(h.CustomerID AS VARCHAR), 'AW'
FROM aw_order_header h LEFT JOIN aw_order_detail d ON h.SalesOrderID = d.SalesOrderID
