SELECT p.ProductID AS productid, p.ProductName AS name, CAST(NULL AS VARCHAR) AS color,
       CAST(0 AS DECIMAL(19,4)) AS standardcost, p.UnitPrice AS listprice, p.UnitsInStock AS quantity,
       CAST(NULL AS VARCHAR) AS subcategory, c.CategoryName AS category, 'NW' AS source
FROM nw_products p LEFT JOIN nw_categories c ON c.CategoryID = p.CategoryID
WHERE p.UnitsInStock IS NOT NULL
