-- uses: order_lines, products, season_category_lines
SELECT COUNT(DISTINCT product_category) AS raw_categories,
       COUNT(DISTINCT CASE WHEN product_category = 'Clothing' THEN 'Clothes' ELSE product_category END)
           AS clean_categories
FROM season_category_lines
