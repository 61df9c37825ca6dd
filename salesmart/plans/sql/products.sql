-- The conformed products of the three companies (accepted rows only), warehouse names.
SELECT p.ProductID AS product_productid, p.Name AS product_name, p.Color AS product_color,
       p.StandardCost AS product_standardcost, p.ListPrice AS product_listprice,
       CASE WHEN s.CategoryName IS NOT NULL THEN s.CategoryName END AS product_category,
       CASE WHEN s.CategoryName IS NOT NULL THEN s.Name END AS product_subcategory,
       COALESCE((SELECT SUM(v.Quantity) FROM aw_inventory v WHERE v.ProductID = p.ProductID), 0)
           AS product_quantity,
       'AW' AS product_source
FROM aw_product p LEFT JOIN aw_subcategory s ON s.ProductSubcategoryID = p.ProductSubcategoryID
WHERE p.Name IS NOT NULL AND p.StandardCost IS NOT NULL AND p.ListPrice IS NOT NULL
UNION ALL
SELECT p.ProductID, p.ProductName, NULL, CAST(0 AS DECIMAL(19,4)), p.UnitPrice, c.CategoryName, NULL,
       p.UnitsInStock, 'NW'
FROM nw_products p LEFT JOIN nw_categories c ON c.CategoryID = p.CategoryID
WHERE p.UnitsInStock IS NOT NULL
UNION ALL
SELECT id, name, color, CAST(0 AS DECIMAL(19,4)), unit_price, Category, NULL, quantity, 'AC'
FROM ac_product WHERE quantity IS NOT NULL
