SELECT p.ProductID AS productid, p.Name AS name, p.Color AS color, p.StandardCost AS standardcost,
       p.ListPrice AS listprice,
       COALESCE((SELECT SUM(v.Quantity) FROM aw_inventory v WHERE v.ProductID = p.ProductID), 0) AS quantity,
       CASE WHEN s.CategoryName IS NOT NULL THEN s.Name END AS subcategory,
       s.CategoryName AS category, 'AW' AS source
FROM aw_product p LEFT JOIN aw_subcategory s ON s.ProductSubcategoryID = p.ProductSubcategoryID
WHERE p.Name IS NOT NULL AND p.StandardCost IS NOT NULL AND p.ListPrice IS NOT NULL
