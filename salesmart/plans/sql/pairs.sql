SELECT x.source, x.id AS productid, y.id AS other_productid, count(*) AS "both", b.n AS n_b, count(*) / a.n AS confidence,
       count(*) / a.n / (b.n / b.baskets) AS lift
FROM items x JOIN items y ON x.source = y.source AND x.order_id = y.order_id AND x.id <> y.id
  JOIN product_baskets a ON a.source = x.source AND a.id = x.id JOIN product_baskets b ON b.source = y.source AND b.id = y.id
GROUP BY x.source, x.id, y.id, a.n, b.n, b.baskets
HAVING count(*) * b.baskets >= a.n * b.n
