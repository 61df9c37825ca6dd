SELECT 'AW' AS source, BusinessEntityID AS employeeid, nullif(JobTitle, '') AS title, nullif(place.City, '') AS city,
       place.CountryRegionCode AS country
FROM (SELECT *, list_sort(list_filter(Addresses, lambda a: a.CountryRegionCode IS NOT NULL))[1] AS place FROM aw_person)
WHERE IsEmployee AND HireDate IS NOT NULL AND BirthDate IS NOT NULL AND place IS NOT NULL
UNION ALL
SELECT Source, EmployeeID, nullif(Title, ''), nullif(City, ''), nullif(Country, '')
FROM flat_employee
WHERE HireDate IS NOT NULL AND BirthDate IS NOT NULL AND (Source = 'NW' OR Country IS NOT NULL)
