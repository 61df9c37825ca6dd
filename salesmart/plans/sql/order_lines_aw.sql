SELECT h.SalesOrderID AS order_id, d.OrderQty AS product_quantity, d.UnitPrice AS product_listprice,
       h.OrderDate AS order_date, h.ShipDate AS shipping_date, d.ProductID AS product_productid,
       h.SalesPersonID AS employee_employeeid, CAST(h.CustomerID AS VARCHAR) AS customer_id, 'AW' AS source
FROM aw_order_header h LEFT JOIN aw_order_detail d ON h.SalesOrderID = d.SalesOrderID
