"""Keep the customer, monthly product and basket tables current as the order fact grows.

Each part of the fact is reduced once, to what it adds to a table: spend by
customer and order date, units and revenue by product and month, product names
by order. A table is then put together from these sums, and no old order line is
read again. A part that a load revises, because its products arrived late, is
reduced anew, and takes the place of what it added before. That concerns only
tables with products: what customers spent stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.plans.baskets import order_baskets
from salesmart.plans.demand import monthly_product_features
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.store import unrevised


def _customer_days(lines: DataFrame) -> DataFrame:
    spend = F.sum(F.col("product_quantity") * F.col("product_listprice")).cast("decimal(38,4)")
    return lines.filter("customer_id IS NOT NULL").groupBy("customer_id", "order_date").agg(spend.alias("spend"))


def _customers(days: DataFrame) -> DataFrame:
    one = days.groupBy("customer_id", "order_date").agg(F.sum("spend").alias("spend"))
    return one.groupBy("customer_id").agg(F.count(F.lit(1)).alias("amountoforders"),
                                          F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,4)").alias("totalpurchaseamount"))


def _product_months(months: DataFrame) -> DataFrame:
    return months.groupBy("product_sk", "order_month").agg(F.sum("product_quantity").alias("product_quantity"),
                                                           F.sum("total_price").cast("decimal(38,4)").alias("total_price"))


def _baskets(baskets: DataFrame) -> DataFrame:
    return baskets.groupBy("order_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))


def refresh_derived_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The three tables for the current state of the fact, by name.

    They are stored as derived tables of the warehouse, where the mining jobs
    find them (see :meth:`Warehouse.derived`).
    """
    # The third value tells whether late products change what a part adds.
    tables: dict[str, tuple[Callable, Callable, bool]] = {
        "customer_features": (_customer_days, _customers, False), "monthly_product_features": (monthly_product_features, _product_months, True),
        "order_baskets": (lambda lines: order_baskets(lines, wh.table("product")), _baskets, True)}
    current, parts = {}, wh.store.parts("order_details")
    for name, (reduce, combine, revised) in tables.items():
        added = f"{name}_by_part"
        done, names = set(wh.store.parts(added)), {part if revised else unrevised(part): part for part in parts}
        for reduced, part in names.items():
            if reduced not in done:
                wh.store.write_part(reduce(wh.store.read_part("order_details", part)), added, reduced)
        current[name] = wh.derived(name, lambda: combine(wh.store.read(added, list(names))))
    return current
