"""Declared schemas of the source extracts and the warehouse tables.

Sources are read with these schemas rather than inferred ones, so a changed
extract fails loudly at the reader instead of silently changing a type.
Money is decimal(19,4) so sums do not depend on partitioning; timestamps are
zone-less (timestamp_ntz); ids are bigint.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_DDL = {
    # AW: normalised order system.
    "aw_subcategory": "ProductSubcategoryID BIGINT, ProductCategoryID BIGINT, Name STRING, "
                      "CategoryName STRING, ModifiedDate TIMESTAMP_NTZ",
    "aw_product": "ProductID BIGINT, Name STRING, ProductNumber STRING, Color STRING, "
                  "StandardCost DECIMAL(19,4), ListPrice DECIMAL(19,4), ProductSubcategoryID BIGINT, "
                  "SellStartDate TIMESTAMP_NTZ, DiscontinuedDate TIMESTAMP_NTZ",
    "aw_inventory": "ProductID BIGINT, LocationID BIGINT, Shelf STRING, Bin BIGINT, Quantity BIGINT, "
                    "ModifiedDate TIMESTAMP_NTZ",
    "aw_order_header": "SalesOrderID BIGINT, RevisionNumber INT, OrderDate TIMESTAMP_NTZ, "
                       "DueDate TIMESTAMP_NTZ, ShipDate TIMESTAMP_NTZ, Status INT, OnlineOrderFlag BOOLEAN, "
                       "CustomerID BIGINT, SalesPersonID BIGINT, TerritoryID BIGINT, Freight DECIMAL(19,4), "
                       "Comment STRING, ModifiedDate TIMESTAMP_NTZ",
    "aw_order_detail": "SalesOrderID BIGINT, SalesOrderDetailID BIGINT, CarrierTrackingNumber STRING, "
                       "OrderQty BIGINT, ProductID BIGINT, SpecialOfferID BIGINT, UnitPrice DECIMAL(19,4), "
                       "UnitPriceDiscount DECIMAL(19,4), ModifiedDate TIMESTAMP_NTZ",
    # NW: flat order system.
    "nw_categories": "CategoryID BIGINT, CategoryName STRING, Description STRING",
    "nw_products": "ProductID BIGINT, ProductName STRING, SupplierID BIGINT, CategoryID BIGINT, "
                   "QuantityPerUnit STRING, UnitPrice DECIMAL(19,4), UnitsInStock BIGINT, "
                   "UnitsOnOrder BIGINT, Discontinued BOOLEAN",
    "nw_orders": "OrderID BIGINT, CustomerID STRING, EmployeeID BIGINT, OrderDate TIMESTAMP_NTZ, "
                 "RequiredDate TIMESTAMP_NTZ, ShippedDate TIMESTAMP_NTZ, ShipVia BIGINT, "
                 "Freight DECIMAL(19,4), ShipName STRING, ShipCity STRING, ShipCountry STRING",
    "nw_order_details": "OrderID BIGINT, ProductID BIGINT, UnitPrice DECIMAL(19,4), Quantity BIGINT, "
                        "Discount DOUBLE",
    # AC: file exports; dates are text such as '16-Mar-2021 12:00:00 AM'.
    "ac_product": "id BIGINT, name STRING, description STRING, size STRING, color STRING, "
                  "quantity BIGINT, unit_price DECIMAL(19,4), Category STRING",
    "ac_sales_order": "id BIGINT, cust_id BIGINT, order_date STRING, fin_code_id STRING, "
                      "region STRING, sales_rep BIGINT",
    "ac_sales_order_item": "id BIGINT, line_id BIGINT, prod_id BIGINT, quantity BIGINT, ship_date STRING",
    # Customers and staff: AW keeps contacts and staff in one table; NW and AC share one file of each kind.
    "aw_customer": "CustomerID BIGINT, PersonID BIGINT, StoreID BIGINT, StoreName STRING, SalesPersonID BIGINT",
    "aw_person": "BusinessEntityID BIGINT, IsEmployee BOOLEAN, JobTitle STRING, Gender STRING, BirthDate TIMESTAMP_NTZ, "
                 "HireDate TIMESTAMP_NTZ, PhoneNumbers ARRAY<STRING>, Addresses ARRAY<STRUCT<AddressID: BIGINT, "
                 "AddressLine1: STRING, City: STRING, PostalCode: STRING, StateProvinceCode: STRING, "
                 "CountryRegionCode: STRING>>",
    "flat_customer": "CustomerID STRING, Source STRING, CompanyName STRING, Address STRING, City STRING, "
                     "PostalCode STRING, Country STRING, Phone STRING",
    "flat_employee": "EmployeeID BIGINT, Source STRING, Title STRING, Gender STRING, BirthDate TIMESTAMP_NTZ, "
                     "HireDate TIMESTAMP_NTZ, City STRING, Region STRING, Country STRING",
}

WAREHOUSE_DDL = {
    "product": "product_sk BIGINT, product_productid BIGINT, product_name STRING, product_color STRING, "
               "product_standardcost DECIMAL(19,4), product_listprice DECIMAL(19,4), "
               "product_category STRING, product_subcategory STRING, product_quantity BIGINT, "
               "product_source STRING",
    "product_rejects": "source STRING, productid BIGINT, reason STRING",
    "order_lines": "order_id BIGINT, product_quantity BIGINT, product_listprice DECIMAL(19,4), "
                   "order_date TIMESTAMP_NTZ, shipping_date TIMESTAMP_NTZ, product_productid BIGINT, "
                   "employee_employeeid BIGINT, customer_id STRING, source STRING",
    "order_rejects": "order_id BIGINT, line_id BIGINT, product_productid BIGINT, reason STRING, "
                     "raw_text STRING",
    "order_details": "order_details_sk BIGINT, order_id BIGINT, product_quantity BIGINT, "
                     "product_listprice DECIMAL(19,4), order_date TIMESTAMP_NTZ, "
                     "shipping_date TIMESTAMP_NTZ, product_productid BIGINT, employee_employeeid BIGINT, "
                     "customer_id STRING, source STRING, product_sk BIGINT",
    # What each part of the fact holds, so that a load reads only parts that it concerns.
    "order_ranges": "part STRING, source STRING, first_id BIGINT, last_id BIGINT, lines BIGINT",
    "open_keys": "part STRING, table_name STRING, source STRING, id STRING",
    "date_table": "DATE_date DATE, DATE_year_nr INT, DATE_month_nr INT, DATE_day_nr INT",
    "customer": "customer_sk BIGINT, customer_id STRING, customer_company_name STRING, "
                "customer_address STRING, customer_city STRING, customer_zip STRING, customer_phone STRING, "
                "customer_source STRING",
    "employee": "employee_sk BIGINT, employee_employeeid BIGINT, employee_title STRING, "
                "employee_gender STRING, employee_city STRING, employee_region STRING, "
                "employee_country STRING, employee_hiredate DATE, employee_birthdate DATE, "
                "employee_source STRING",
    "employee_rejects": "source STRING, employeeid BIGINT, reason STRING",
}

# Columns of one conformed product row before the warehouse prefix is added.
PRODUCT_COLUMNS = ["productid", "name", "color", "standardcost", "listprice", "quantity",
                   "subcategory", "category", "source"]

# Columns of one conformed order line, in warehouse order.
ORDER_LINE_COLUMNS = ["order_id", "product_quantity", "product_listprice", "order_date",
                      "shipping_date", "product_productid", "employee_employeeid", "customer_id",
                      "source"]


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_DDL[name])


def warehouse_schema(name: str, more: str | None = None) -> StructType:
    return StructType.fromDDL(", ".join([WAREHOUSE_DDL[name], *([more] if more else [])]))
