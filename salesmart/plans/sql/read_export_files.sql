SELECT 'ac_product' AS table_name, COUNT(*) AS rows, CAST(0 AS BIGINT) AS bad_dates,
       CAST(0 AS BIGINT) AS null_dates FROM ac_product
UNION ALL
SELECT 'ac_sales_order', COUNT(*),
       COUNT(*) FILTER (WHERE order_date IS NOT NULL
                        AND try_strptime(order_date, '%d-%b-%Y %I:%M:%S %p') IS NULL),
       COUNT(*) FILTER (WHERE order_date IS NULL) FROM ac_sales_order
UNION ALL
SELECT 'ac_sales_order_item', COUNT(*),
       COUNT(*) FILTER (WHERE ship_date IS NOT NULL
                        AND try_strptime(ship_date, '%d-%b-%Y %I:%M:%S %p') IS NULL),
       COUNT(*) FILTER (WHERE ship_date IS NULL) FROM ac_sales_order_item
