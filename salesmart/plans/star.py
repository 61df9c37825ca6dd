"""The whole star schema: products, customers, staff and dates around the order fact.

The load works as that of :mod:`salesmart.plans.warehouse`, with customers and
staff as two more dimensions. Every line of the fact carries the keys of its
product, customer and employee. One that arrives after its sales gets them
with the load that brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import date_parts
from salesmart.plans.customers import CUSTOMER_COLUMNS
from salesmart.plans.employees import EMPLOYEE_COLUMNS, staff_dates
from salesmart.plans.orders import all_order_lines, all_refused_lines
from salesmart.plans.people import accepted_staff, customer_number, customers_on_file, refused_staff, staff_on_file
from salesmart.plans.products import LoadCounts, load_keyed_dimension, one_row_per_key
from salesmart.plans.warehouse import PRODUCT, Lookup, Warehouse, observed_days, parts_to_key, shared_warehouse

CUSTOMER = Lookup("customer", "customer_sk", "customer_source", "customer_id", customer_number)
EMPLOYEE = Lookup("employee", "employee_sk", "employee_source", "employee_employeeid", lambda: F.col("employee_employeeid"))


class StarWarehouse(Warehouse):
    """A warehouse with all four dimensions. Rows that a dimension or the fact refuses go to its rejects table, with source and reason."""

    lookups = (PRODUCT, CUSTOMER, EMPLOYEE)

    def load_customers(self) -> LoadCounts:
        inserted, skipped = load_keyed_dimension(self.store, "customer", customers_on_file(self.src), ["customer_source", "customer_id"],
                                                 "customer_sk", ["customer_sk", *CUSTOMER_COLUMNS])
        return LoadCounts("customer", inserted, skipped, 0)

    def load_employees(self) -> LoadCounts:
        staff = staff_on_file(self.src)
        keys = ["employee_source", "employee_employeeid"]
        refused = refused_staff(staff)
        self.store.insert_absent(refused, "employee_rejects", ["source", "employeeid", "reason"])
        inserted, skipped = load_keyed_dimension(self.store, "employee", one_row_per_key(accepted_staff(staff), keys), keys,
                                                 "employee_sk", ["employee_sk", *EMPLOYEE_COLUMNS])
        return LoadCounts("employee", inserted, skipped, refused.count())

    def load_dates(self) -> LoadCounts:
        """Insert the days of new order lines and of staff; days of this delivery that were there before are skipped."""
        staff = staff_dates(self.store.read("employee")).select(F.col("DATE_date").alias("day"))
        new = parts_to_key(self.store)
        days = staff.unionByName(observed_days(self.store.read("order_lines", new))) if new else staff
        skipped = 0
        if self.store.exists("date_table"):
            delivered = staff.unionByName(observed_days(all_order_lines(self.src, dealt=False))).distinct()
            skipped = delivered.join(self.store.read("date_table"), F.col("day") == F.col("DATE_date"), "left_semi").count()
        rows = days.distinct().select(*date_parts(F.col("day")))
        return LoadCounts("date_table", self.store.insert_absent(rows, "date_table", ["DATE_date"]).count(), skipped, 0)

    def load(self) -> list[LoadCounts]:
        """Run every step in order, all dimensions before the fact; a rerun inserts nothing and changes no key."""
        dimensions = [self.load_products(), self.load_customers(), self.load_employees()]
        lines = self.load_order_lines()
        dimensions.append(self.load_dates())
        inserted = self.load_order_details().inserted
        refused = all_refused_lines(self.src).count()
        return [*dimensions, LoadCounts("order_details", inserted, lines.skipped, refused)]


def loaded_star(spark: SparkSession, source_dir: str) -> StarWarehouse:
    """The star warehouse of ``source_dir``, loaded once per Spark application; a stored one is read as it stands."""
    return shared_warehouse(spark, source_dir, StarWarehouse, ["order_details", "customer", "employee"])
