"""Employee dimension: conform three companies' staff into one table.

AC staff get their country through the state lookup and AW staff their
city and country through the entity-address bridge, the address and the
state/province; staff without a match drop out, as in the original load.
NW staff carry every column directly. Dates become ``date``; empty text
becomes NULL. Staff without a hire or birth date are refused with a reason
instead of failing the load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import date_parts
from salesmart.operators.joins import bounded
from salesmart.plans.products import load_keyed_dimension
from salesmart.sources.store import TableStore

EMPLOYEE_COLUMNS = ["employee_employeeid", "employee_title", "employee_gender", "employee_city",
                    "employee_region", "employee_country", "employee_hiredate", "employee_birthdate",
                    "employee_source"]


@dataclass
class StaffSources:
    ac_employee: DataFrame       # emp_ID, city, state, start_date, sex, birth_date
    ac_state: DataFrame          # state_id, country
    aw_employee: DataFrame       # BusinessEntityID, JobTitle, BirthDate, Gender, HireDate
    aw_entity_address: DataFrame  # BusinessEntityID, AddressID
    aw_address: DataFrame        # AddressID, City, StateProvinceID
    aw_state_province: DataFrame  # StateProvinceID, CountryRegionCode
    nw_employees: DataFrame      # EmployeeID, Title, HireDate, City, Region, Country, BirthDate


def _blank_to_null(c: F.Column) -> F.Column:
    return F.nullif(c, F.lit(""))


def employee_geography(src: StaffSources) -> DataFrame:
    """AC and AW staff with city and country resolved; unmatched staff drop out."""
    ac = (src.ac_employee.join(bounded(src.ac_state), F.col("state") == F.col("state_id"), "inner")
          .select(F.col("emp_ID").cast("bigint").alias("employeeid"), F.lit(None).cast("string").alias("title"),
                  F.col("sex").alias("gender"), F.col("city"), F.lit(None).cast("string").alias("region"),
                  F.col("country"), F.col("start_date").cast("date").alias("hiredate"),
                  F.col("birth_date").cast("date").alias("birthdate"), F.lit("AC").alias("source")))
    aw = (src.aw_employee
          .join(src.aw_entity_address, "BusinessEntityID", "inner")
          .join(src.aw_address.select("AddressID", "City", "StateProvinceID"), "AddressID", "inner")
          .join(bounded(src.aw_state_province.select("StateProvinceID", "CountryRegionCode")),
                "StateProvinceID", "inner")
          .select(F.col("BusinessEntityID").cast("bigint").alias("employeeid"), F.col("JobTitle").alias("title"),
                  F.col("Gender").alias("gender"), F.col("City").alias("city"),
                  F.lit(None).cast("string").alias("region"), F.col("CountryRegionCode").alias("country"),
                  F.col("HireDate").cast("date").alias("hiredate"),
                  F.col("BirthDate").cast("date").alias("birthdate"), F.lit("AW").alias("source")))
    return ac.unionByName(aw)


def conformed_employees(src: StaffSources) -> DataFrame:
    """NW, AW and AC staff with warehouse columns; '' becomes NULL, dates become ``date``."""
    nw = src.nw_employees.select(
        F.col("EmployeeID").cast("bigint").alias("employeeid"), F.col("Title").alias("title"),
        F.lit(None).cast("string").alias("gender"), F.col("City").alias("city"), F.col("Region").alias("region"),
        F.col("Country").alias("country"), F.col("HireDate").cast("date").alias("hiredate"),
        F.col("BirthDate").cast("date").alias("birthdate"), F.lit("NW").alias("source"))
    staff = nw.unionByName(employee_geography(src))
    text = ["title", "gender", "city", "region", "country"]
    return staff.select(
        F.col("employeeid").alias("employee_employeeid"),
        *[_blank_to_null(F.col(c)).alias(f"employee_{c}") for c in text],
        F.col("hiredate").alias("employee_hiredate"), F.col("birthdate").alias("employee_birthdate"),
        F.col("source").alias("employee_source"))


def refused_employees(staff: DataFrame) -> DataFrame:
    """Staff that the dimension can't hold, with the reason; all others are accepted."""
    return (staff.filter(F.col("employee_hiredate").isNull() | F.col("employee_birthdate").isNull()
                         | F.col("employee_employeeid").isNull())
            .select(F.col("employee_source").alias("source"), F.col("employee_employeeid").alias("employeeid"),
                    F.when(F.col("employee_hiredate").isNull(), F.lit("missing_hire_date"))
                    .when(F.col("employee_birthdate").isNull(), F.lit("missing_birth_date"))
                    .otherwise(F.lit("missing_employee_id")).alias("reason")))


def accepted_employees(staff: DataFrame) -> DataFrame:
    """One row per (source, employee id) with both dates; the lowest attribute tuple wins."""
    keys = ["employee_source", "employee_employeeid"]
    attrs = [c for c in EMPLOYEE_COLUMNS if c not in keys]
    return (staff.filter(F.col("employee_hiredate").isNotNull() & F.col("employee_birthdate").isNotNull()
                         & F.col("employee_employeeid").isNotNull())
            .groupBy(*keys).agg(F.min(F.struct(*attrs)).alias("_r"))
            .select(*[F.col(f"_r.{c}").alias(c) if c in attrs else F.col(c) for c in EMPLOYEE_COLUMNS]))


def staff_dates(employees: DataFrame) -> DataFrame:
    """Distinct hire and birth dates of the staff, with their parts."""
    d = F.explode(F.array_compact(F.array("employee_hiredate", "employee_birthdate")))
    return employees.select(d.alias("d")).distinct().select(*date_parts(F.col("d")))


def dates_with_staff(order_dates: DataFrame, employees: DataFrame) -> DataFrame:
    """The date dimension over order and ship dates plus staff hire and birth dates."""
    return order_dates.unionByName(staff_dates(employees)).distinct()


def load_dim_employee(store: TableStore, staff: DataFrame) -> tuple[int, int, int]:
    """Load the employee dimension; refused staff go to ``employee_rejects``."""
    refused = refused_employees(staff)
    store.insert_absent(refused, "employee_rejects", ["source", "employeeid", "reason"])
    inserted, skipped = load_keyed_dimension(store, "employee", accepted_employees(staff),
                                             ["employee_source", "employee_employeeid"], "employee_sk",
                                             ["employee_sk", *EMPLOYEE_COLUMNS])
    return inserted, skipped, refused.count()
