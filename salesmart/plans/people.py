"""Customers and staff on file, conformed to one row each.

AW keeps contacts and staff in one person table, with lists of phones and
addresses; the smallest of each counts. NW and AC deliver flat files. NW ids
are typed by hand on orders, so they are compared without edge spaces and in
upper case.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.customers import CUSTOMER_COLUMNS
from salesmart.plans.employees import EMPLOYEE_COLUMNS
from salesmart.sources.extracts import Extracts


def customer_number(source: Column | str = "source", customer_id: Column | str = "customer_id") -> Column:
    """The id by which a customer is told apart within its source."""
    source, customer_id = (F.col(c) if isinstance(c, str) else c for c in (source, customer_id))
    typed = F.translate(F.trim(customer_id), ascii_lowercase, ascii_uppercase)
    return F.when(source == "NW", typed).otherwise(customer_id)


def customers_on_file(src: Extracts) -> DataFrame:
    """One row for each customer of the three companies, with the warehouse's columns.

    An AW customer's contact is its person, or else its salesperson. A contact
    without a phone has no address either. Of NW rows whose ids agree, the one
    with the smallest stored id counts.
    """
    contact = src.aw_person.select(F.col("BusinessEntityID").alias("contact"), F.array_min("PhoneNumbers").alias("phone"),
                                   F.array_min("Addresses").alias("place"))
    place = F.when(F.col("phone").isNotNull(), F.col("place"))
    aw = (src.aw_customer.withColumn("contact", F.coalesce("PersonID", "SalesPersonID")).join(contact, "contact", "left")
          .select(F.col("CustomerID").cast("string").alias("customer_id"), F.col("StoreName").alias("customer_company_name"),
                  place["AddressLine1"].alias("customer_address"), place["City"].alias("customer_city"),
                  place["PostalCode"].alias("customer_zip"), F.col("phone").alias("customer_phone"), F.lit("AW").alias("customer_source")))
    first = F.min(F.struct("CustomerID", "CompanyName", "Address", "City", "PostalCode", "Phone")).alias("r")
    flat = (src.flat_customer.groupBy("Source", customer_number("Source", "CustomerID").alias("customer_id")).agg(first)
            .select("customer_id", F.col("r.CompanyName").alias("customer_company_name"), F.col("r.Address").alias("customer_address"),
                    F.col("r.City").alias("customer_city"), F.col("r.PostalCode").alias("customer_zip"),
                    F.col("r.Phone").alias("customer_phone"), F.col("Source").alias("customer_source")))
    return aw.unionByName(flat).select(*CUSTOMER_COLUMNS)


def staff_on_file(src: Extracts) -> DataFrame:
    """One row for each member of staff, with the warehouse's columns and the ``reason`` why the dimension refuses it, if it does.

    Staff need a hire date, a birth date and, at AC and AW, a country. AW staff
    may have several addresses; the smallest one with a country counts.
    """
    def conformed(df: DataFrame, source: Column, employee: str, title: Column, city: Column, region: Column, country: Column) -> DataFrame:
        blank = [F.nullif(c, F.lit("")).alias(f"employee_{name}") for name, c in
                 {"title": title, "gender": F.col("Gender"), "city": city, "region": region, "country": country}.items()]
        reason = (F.when(F.col("HireDate").isNull(), "missing_hire_date").when(F.col("BirthDate").isNull(), "missing_birth_date")
                  .when((source != "NW") & country.isNull(), "missing_country"))
        return df.select(F.col(employee).alias("employee_employeeid"), *blank, F.to_date("HireDate").alias("employee_hiredate"),
                         F.to_date("BirthDate").alias("employee_birthdate"), source.alias("employee_source"), reason.alias("reason"))

    known = F.filter("Addresses", lambda a: a.CountryRegionCode.isNotNull())
    aw = src.aw_person.filter("IsEmployee").withColumn("place", F.array_min(known))
    return (conformed(src.flat_employee, F.col("Source"), "EmployeeID", F.col("Title"), F.col("City"), F.col("Region"), F.col("Country"))
            .unionByName(conformed(aw, F.lit("AW"), "BusinessEntityID", F.col("JobTitle"), F.col("place.City"), F.lit(None).cast("string"),
                                   F.col("place.CountryRegionCode"))))


def accepted_staff(staff: DataFrame) -> DataFrame:
    return staff.filter("reason IS NULL").select(*EMPLOYEE_COLUMNS)


def refused_staff(staff: DataFrame) -> DataFrame:
    return staff.filter("reason IS NOT NULL").select(F.col("employee_source").alias("source"), F.col("employee_employeeid").alias("employeeid"), "reason")
