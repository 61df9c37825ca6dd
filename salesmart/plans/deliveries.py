"""Deliveries of orders that are checked before anybody reads them.

A delivery is written first and judged by what was written. A good one becomes
visible in one step. A broken one stays invisible as a whole, so that readers
keep the last good state, and its refused lines tell what was wrong.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.plans.orders import all_order_lines, all_refused_lines
from salesmart.plans.sales import revenue
from salesmart.plans.warehouse import ORDER_KEY
from salesmart.schemas import WAREHOUSE_DDL
from salesmart.sources.extracts import Extracts
from salesmart.sources.snapshots import Snapshots
from salesmart.sources.store import TableStore

SCHEMAS = {"order_details": WAREHOUSE_DDL["order_lines"], "order_rejects": f"{WAREHOUSE_DDL['order_rejects']}, delivery INT"}


@dataclass(frozen=True)
class Checked:
    """What a delivery brought, and whether readers see it."""

    delivery: int
    accepted: int
    refused: int
    published: bool


def guarded_orders(spark: SparkSession, root: str) -> Snapshots:
    """The tables of checked deliveries under ``root``; empty at first."""
    return Snapshots(TableStore(spark, root), SCHEMAS)


def load_checked(tables: Snapshots, src: Extracts, delivery: int) -> Checked:
    """Write a delivery, and publish it unless more of its AC lines are refused than accepted.

    Only AC delivers dates as text, so only its lines can be refused. Orders
    that readers see already are skipped. Refused lines are kept in
    ``order_rejects`` in any case.
    """
    part = tables.write("order_details", all_order_lines(src))
    refused_part = tables.write("order_rejects", all_refused_lines(src).withColumn("delivery", F.lit(delivery)))
    written = tables.read("order_details", [part])
    sources = {r.source: r for r in written.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"), F.min("order_id").alias("low"), F.max("order_id").alias("high")).collect()}
    refused = tables.read("order_rejects", [refused_part]).count()
    good = refused <= (sources["AC"].lines if "AC" in sources else 0)
    changes = {"order_rejects": [*tables.parts("order_rejects"), refused_part]}
    if good and sources:
        # Only orders within the delivered ids can be there already; the range reaches the scan.
        near = F.col("order_id").between(min(r.low for r in sources.values()), max(r.high for r in sources.values()))
        visible = tables.read("order_details").filter(near).select(*ORDER_KEY).distinct()
        if not written.join(visible, ORDER_KEY, "left_semi").isEmpty():
            part = tables.write("order_details", written.join(visible, ORDER_KEY, "left_anti"))
        changes["order_details"] = [*tables.parts("order_details"), part]
    tables.publish(**changes)
    return Checked(delivery, sum(r.lines for r in sources.values()), refused, good)


def visible_sales(tables: Snapshots) -> DataFrame:
    """One row: the number of lines that readers see, and what they are worth."""
    return tables.read("order_details").agg(F.count(F.lit(1)).alias("visible_lines"), revenue().alias("visible_revenue"))
