-- uses: order_lines, products, season_category_lines
SELECT order_id, source, product_source,
       CASE WHEN month(order_date) IN (12, 1, 2) THEN 1 WHEN month(order_date) IN (3, 4, 5) THEN 2
            WHEN month(order_date) IN (6, 7, 8) THEN 3 ELSE 4 END AS season,
       CASE label WHEN 'Clothes' THEN 1 WHEN 'Accessories' THEN 2 WHEN 'Dairy Products' THEN 3
            WHEN 'Grains/Cereals' THEN 4 WHEN 'Produce' THEN 5 WHEN 'Seafood' THEN 6
            WHEN 'Condiments' THEN 7 WHEN 'Confections' THEN 8 WHEN 'Beverages' THEN 9
            WHEN 'Meat/Poultry' THEN 10 WHEN 'Bikes' THEN 11 WHEN 'Components' THEN 12 END AS category_code,
       product_quantity AS weight
FROM (SELECT *, CASE WHEN product_category = 'Clothing' THEN 'Clothes' ELSE product_category END AS label
      FROM season_category_lines WHERE product_category IS NOT NULL)
WHERE product_quantity IS NOT NULL
  AND label IN ('Clothes', 'Accessories', 'Dairy Products', 'Grains/Cereals', 'Produce', 'Seafood',
                'Condiments', 'Confections', 'Beverages', 'Meat/Poultry', 'Bikes', 'Components')
