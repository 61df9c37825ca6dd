SELECT order_id, line_id, product_productid, reason,
       CASE WHEN reason = 'bad_order_date' THEN order_text ELSE ship_text END AS raw_text
FROM (SELECT i.id AS order_id, i.line_id, i.prod_id AS product_productid,
             o.order_date AS order_text, i.ship_date AS ship_text,
             CASE WHEN try_strptime(o.order_date, '%d-%b-%Y %I:%M:%S %p') IS NULL THEN 'bad_order_date'
                  WHEN i.ship_date IS NOT NULL
                       AND try_strptime(i.ship_date, '%d-%b-%Y %I:%M:%S %p') IS NULL THEN 'bad_ship_date'
             END AS reason
      FROM ac_sales_order o JOIN ac_sales_order_item i ON o.id = i.id JOIN ac_product p ON p.id = i.prod_id)
WHERE reason IS NOT NULL
