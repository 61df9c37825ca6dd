-- uses: order_lines, products, items, product_baskets, pairs
SELECT source, productid, CAST(position AS INTEGER) AS position, p.product_name, other_productid, o.product_name AS other_name, "both", confidence, lift
FROM (
  SELECT *, row_number() OVER (PARTITION BY source, productid ORDER BY "both" DESC, n_b, other_productid) AS position FROM pairs
) LEFT JOIN products p ON p.product_source = source AND p.product_productid = productid
  LEFT JOIN products o ON o.product_source = source AND o.product_productid = other_productid
WHERE position <= 5
