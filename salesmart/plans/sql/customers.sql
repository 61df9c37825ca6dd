SELECT 'AW' AS source, CAST(c.CustomerID AS VARCHAR) AS customer_id, c.StoreName AS company_name,
       CASE WHEN p.phone IS NOT NULL THEN p.place.AddressLine1 END AS address,
       CASE WHEN p.phone IS NOT NULL THEN p.place.City END AS city,
       CASE WHEN p.phone IS NOT NULL THEN p.place.PostalCode END AS zip, p.phone
FROM aw_customer c LEFT JOIN (
  SELECT BusinessEntityID, list_min(PhoneNumbers) AS phone, list_sort(Addresses)[1] AS place FROM aw_person
) p ON p.BusinessEntityID = coalesce(c.PersonID, c.SalesPersonID)
UNION ALL
SELECT Source, key, CompanyName, Address, City, PostalCode, Phone
FROM (SELECT *, CASE WHEN Source = 'NW' THEN upper(trim(CustomerID)) ELSE CustomerID END AS key FROM flat_customer)
QUALIFY row_number() OVER (PARTITION BY Source, key ORDER BY CustomerID) = 1
