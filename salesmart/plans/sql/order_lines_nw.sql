SELECT o.OrderID AS order_id, d.Quantity AS product_quantity, d.UnitPrice AS product_listprice,
       o.OrderDate AS order_date, o.ShippedDate AS shipping_date, d.ProductID AS product_productid,
       o.EmployeeID AS employee_employeeid, o.CustomerID AS customer_id, 'NW' AS source
FROM nw_orders o LEFT JOIN nw_order_details d ON o.OrderID = d.OrderID
