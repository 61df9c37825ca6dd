SELECT 'AW' AS source, ProductID AS productid, OrderDate AS ordered, CAST(OrderQty AS DECIMAL(9, 0)) AS quantity, CAST(UnitPrice AS DECIMAL(14, 4)) AS price,
       CAST(UnitPriceDiscount AS DECIMAL(7, 4)) AS discount
FROM aw_order_header JOIN aw_order_detail USING (SalesOrderID)
UNION ALL
SELECT 'NW', ProductID, OrderDate, Quantity, UnitPrice, CASE WHEN isfinite(Discount) THEN CAST(round(Discount, 4) AS DECIMAL(7, 4)) ELSE 0 END
FROM nw_orders JOIN nw_order_details USING (OrderID)
UNION ALL
SELECT source, product_productid, order_date, product_quantity, product_listprice, 0 FROM order_lines WHERE source = 'AC'
