-- uses: order_lines, products, season_category_lines
SELECT order_id, source, product_source, product_category,
       CASE WHEN label IN ('Clothes', 'Accessories', 'Dairy Products', 'Grains/Cereals', 'Produce', 'Seafood',
                           'Condiments', 'Confections', 'Beverages', 'Meat/Poultry', 'Bikes', 'Components')
            THEN 'missing_quantity' ELSE 'unknown_category' END AS reason
FROM (SELECT *, CASE WHEN product_category = 'Clothing' THEN 'Clothes' ELSE product_category END AS label
      FROM season_category_lines WHERE product_category IS NOT NULL)
WHERE product_quantity IS NULL
   OR label NOT IN ('Clothes', 'Accessories', 'Dairy Products', 'Grains/Cereals', 'Produce', 'Seafood',
                    'Condiments', 'Confections', 'Beverages', 'Meat/Poultry', 'Bikes', 'Components')
