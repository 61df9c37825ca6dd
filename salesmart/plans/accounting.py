"""Account for every order line: loaded, refused or dropped, and why.

Headers and lines are counted per order first, and the counts are joined. So
repeated headers multiply with their lines as they do in the fact, but no line
is joined to a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_bad_export_timestamp
from salesmart.operators.joins import bounded
from salesmart.sources.extracts import Extracts

_COLUMNS = ["source", "outcome", "source_rows", "units", "fact_lines"]


def _reconciled(source: str, headers: DataFrame, lines: DataFrame, outcome: Column, empty_orders_load: bool) -> DataFrame:
    """Outcomes of one company. ``headers``: id, headers, readable; ``lines``: id, fault, n, units."""
    both = headers.join(lines, "id", "full")
    has_lines = F.col("n").isNotNull()
    result = F.when(F.col("headers").isNull(), "no_order").when(~has_lines, "no_lines").otherwise(outcome)
    loaded = F.when(F.col("outcome") == "loaded", F.col("n") * F.col("readable"))
    if empty_orders_load:
        loaded = F.when(F.col("outcome") == "no_lines", F.col("headers")).otherwise(loaded)
    return (both.withColumn("outcome", result)
            .select(F.lit(source).alias("source"), "outcome", F.coalesce("n", "headers").alias("rows"), "units", loaded.alias("loaded"))
            .groupBy("source", "outcome").agg(F.sum("rows").alias("source_rows"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
                                              F.coalesce(F.sum("loaded"), F.lit(0)).alias("fact_lines")).select(*_COLUMNS))


def _plain(source: str, header: DataFrame, order: str, detail: DataFrame, quantity: str) -> DataFrame:
    headers = header.groupBy(F.col(order).alias("id")).agg(F.count(F.lit(1)).alias("headers")).withColumn("readable", F.col("headers"))
    lines = detail.groupBy(F.col(order).alias("id")).agg(F.count(F.lit(1)).alias("n"), F.sum(quantity).alias("units"))
    return _reconciled(source, headers, lines, F.lit("loaded"), True)


def account_for_order_lines(src: Extracts) -> DataFrame:
    """One row per company and outcome: source rows, their units, and the lines of the fact that they gave.

    ``fact_lines`` adds up to the fact, company by company. AC lines can name
    unknown products or have unreadable dates; an AC order's date counts as
    readable if that of any of its headers is.
    """
    dates = F.col("order_date").isNull() | is_bad_export_timestamp("order_date")
    headers = src.ac_sales_order.groupBy("id").agg(F.count(F.lit(1)).alias("headers"), F.count_if(~dates).alias("readable"))
    known = bounded(src.ac_product.select(F.col("id").alias("prod_id"), F.lit(True).alias("known")))
    fault = F.when(F.col("known").isNull(), "unknown_product").when(is_bad_export_timestamp("ship_date"), "bad_ship_date")
    lines = (src.ac_sales_order_item.join(known, "prod_id", "left").groupBy("id", fault.alias("fault"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units")))
    outcome = (F.when(F.col("fault") == "unknown_product", F.col("fault")).when(F.col("readable") == 0, "bad_order_date")
               .otherwise(F.coalesce("fault", F.lit("loaded"))))
    return (_plain("AW", src.aw_order_header, "SalesOrderID", src.aw_order_detail, "OrderQty")
            .unionByName(_plain("NW", src.nw_orders, "OrderID", src.nw_order_details, "Quantity"))
            .unionByName(_reconciled("AC", headers, lines, outcome, False)))
