SELECT order_id, product_quantity, product_listprice, order_date, shipping_date, product_productid,
       employee_employeeid, customer_id, source FROM (
SELECT o.id AS order_id, i.quantity AS product_quantity, p.unit_price AS product_listprice,
       try_strptime(o.order_date, '%d-%b-%Y %I:%M:%S %p') AS order_date,
       try_strptime(i.ship_date, '%d-%b-%Y %I:%M:%S %p') AS shipping_date,
       i.prod_id AS product_productid, o.sales_rep AS employee_employeeid,
       CAST(o.cust_id AS VARCHAR) AS customer_id, 'AC' AS source,
       i.ship_date AS ship_text
FROM ac_sales_order o JOIN ac_sales_order_item i ON o.id = i.id JOIN ac_product p ON p.id = i.prod_id)
WHERE order_date IS NOT NULL AND (ship_text IS NULL OR shipping_date IS NOT NULL)
