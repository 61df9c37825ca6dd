"""Customer and staff extracts in the layouts that the conforming code takes.

AW delivers a contact's phones and addresses as lists in its person table and
a store's attributes with its customers; NW and AC share one customer file
and one staff file. Each is split into the tables of its system.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans import customers as CU
from salesmart.plans import employees as EM
from salesmart.sources.extracts import Extracts

def _addresses(person: DataFrame) -> DataFrame:
    """One row for each person and address."""
    return person.select("BusinessEntityID", F.explode("Addresses").alias("a")).select("BusinessEntityID", "a.*")


def aw_customer_sources(src: Extracts) -> CU.AwCustomerSources:
    customer, person = src.aw_customer, src.aw_person
    store = (customer.filter("StoreID IS NOT NULL")
             .select(F.col("StoreID").alias("BusinessEntityID"), F.col("StoreName").alias("Name"), "SalesPersonID").distinct())
    phone = person.select("BusinessEntityID", F.explode("PhoneNumbers").alias("PhoneNumber"))
    addresses = _addresses(person)
    address = addresses.select("AddressID", "AddressLine1", "City", "PostalCode",
                               F.col("StateProvinceCode").alias("StateProvinceID")).distinct()
    return CU.AwCustomerSources(customer.select("CustomerID", "StoreID", "PersonID"), store, phone,
                                addresses.select("BusinessEntityID", "AddressID"), address)


def state_province(src: Extracts) -> DataFrame:
    return (_addresses(src.aw_person).filter("CountryRegionCode IS NOT NULL")
            .select(F.col("StateProvinceCode").alias("StateProvinceID"), "CountryRegionCode").distinct())


def nw_customers(src: Extracts) -> DataFrame:
    return src.flat_customer.filter("Source = 'NW'")


def ac_customers(src: Extracts) -> DataFrame:
    return src.flat_customer.filter("Source = 'AC'").select(
        F.col("CustomerID").alias("id"), F.col("CompanyName").alias("company_name"), F.col("Address").alias("address"),
        F.col("City").alias("city"), F.col("PostalCode").alias("zip"), F.col("Phone").alias("phone"))


def staff_sources(src: Extracts) -> EM.StaffSources:
    flat = src.flat_employee
    ac = flat.filter("Source = 'AC'")
    ac_employee = ac.select(F.col("EmployeeID").alias("emp_ID"), F.col("City").alias("city"), F.col("Region").alias("state"),
                            F.col("HireDate").alias("start_date"), F.col("Gender").alias("sex"),
                            F.col("BirthDate").alias("birth_date"))
    ac_state = ac.filter("Country IS NOT NULL").select(F.col("Region").alias("state_id"), F.col("Country").alias("country")).distinct()
    aw = aw_customer_sources(src)
    return EM.StaffSources(ac_employee, ac_state, src.aw_person.filter("IsEmployee"),
                           aw.entity_address, aw.address, state_province(src), flat.filter("Source = 'NW'"))


def all_customers(src: Extracts) -> DataFrame:
    contacts = CU.customer_contacts(aw_customer_sources(src))
    return CU.conformed_customers(contacts, nw_customers(src), ac_customers(src))
