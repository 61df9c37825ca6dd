SELECT id AS productid, name, color, CAST(0 AS DECIMAL(19,4)) AS standardcost, unit_price AS listprice,
       quantity, CAST(NULL AS VARCHAR) AS subcategory, Category AS category, 'AC' AS source
FROM ac_product WHERE quantity IS NOT NULL
