-- uses: order_lines, customer_features
SELECT customer_id,
       CASE WHEN MAX(amountoforders) OVER () = MIN(amountoforders) OVER () THEN 0.0
            ELSE (amountoforders - MIN(amountoforders) OVER ())::DOUBLE
                 / (MAX(amountoforders) OVER () - MIN(amountoforders) OVER ()) END AS amountoforders,
       CASE WHEN MAX(totalpurchaseamount) OVER () = MIN(totalpurchaseamount) OVER () THEN 0.0
            ELSE (totalpurchaseamount::DOUBLE - MIN(totalpurchaseamount::DOUBLE) OVER ())
                 / (MAX(totalpurchaseamount::DOUBLE) OVER () - MIN(totalpurchaseamount::DOUBLE) OVER ())
       END AS totalpurchaseamount
FROM customer_features
