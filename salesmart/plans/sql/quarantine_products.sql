SELECT 'AW' AS source, ProductID AS productid, 'missing_attribute' AS reason FROM aw_product
WHERE Name IS NULL OR StandardCost IS NULL OR ListPrice IS NULL
UNION ALL
SELECT 'NW', ProductID, 'missing_stock' FROM nw_products WHERE UnitsInStock IS NULL
UNION ALL
SELECT 'AC', id, 'missing_stock' FROM ac_product WHERE quantity IS NULL
