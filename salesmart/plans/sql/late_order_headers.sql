SELECT DISTINCT SalesOrderID AS order_id, OrderDate AS order_date, ShipDate AS shipping_date,
       ModifiedDate AS arrived,
       date_diff('day', CAST(COALESCE(ShipDate, OrderDate) AS DATE), CAST(ModifiedDate AS DATE)) AS lag_days
FROM aw_order_header
WHERE date_diff('day', CAST(COALESCE(ShipDate, OrderDate) AS DATE), CAST(ModifiedDate AS DATE)) > 30
