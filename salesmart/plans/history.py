"""Every version that a product's name and list price had, and sales at the list price of their day.

Versions are only ever added, and so are the dates on which they ended. A
delivery is compared with the current versions alone, so its cost doesn't grow
with the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.operators.keys import max_key, number_written_rows
from salesmart.plans.products import one_row_per_key
from salesmart.schemas import WAREHOUSE_DDL
from salesmart.sources.snapshots import Snapshots
from salesmart.sources.store import TableStore

_VERSION = "version_sk BIGINT, source STRING, productid BIGINT, valid_from DATE, product_name STRING, listprice DECIMAL(19,4)"
_COLUMNS = ["version_sk", "source", "productid", "valid_from", "product_name", "listprice"]
SCHEMAS = {"product_versions": _VERSION, "current_versions": _VERSION, "ended_versions": "version_sk BIGINT, valid_to DATE",
           "order_details": f"{WAREHOUSE_DDL['order_lines']}, version_sk BIGINT"}


def product_versions(spark: SparkSession, root: str) -> Snapshots:
    """The tables of product versions under ``root``; empty at first."""
    return Snapshots(TableStore(spark, root), SCHEMAS)


def deliver_products(tables: Snapshots, products: DataFrame, day: dt.date) -> None:
    """Compare all products on file on ``day`` (source, productid, product_name, listprice) with the current versions.

    A new name or price begins a new version. The version of a product that is
    missing ends; if the product returns, it gets a new one. Null equals null.
    """
    keys = ["source", "productid"]
    given = one_row_per_key(products.select(*keys, F.col("product_name").alias("name"), F.col("listprice").alias("price")), keys)
    both = given.withColumn("given", F.lit(True)).join(tables.read("current_versions"), keys, "full")
    same = F.col("given").isNotNull() & F.col("version_sk").isNotNull() & F.expr("name <=> product_name AND price <=> listprice")
    compared = tables.store.stage(both.withColumn("same", same), "compared_products")

    new = compared.filter("given AND NOT same").select(*keys, F.lit(day).alias("valid_from"), F.col("name").alias("product_name"), F.col("price").alias("listprice"))
    start = max_key(tables.read("product_versions"), "version_sk")
    keyed = number_written_rows(tables.store.stage(new, "new_versions"), "version_sk", start=start).select(*_COLUMNS)
    added = tables.write("product_versions", keyed)
    ended = tables.write("ended_versions", compared.filter("version_sk IS NOT NULL AND NOT same").select("version_sk", F.lit(day).alias("valid_to")))
    current = tables.write("current_versions", compared.filter("same").select(*_COLUMNS).unionByName(tables.read("product_versions", [added])))
    tables.publish(product_versions=[*tables.parts("product_versions"), added], ended_versions=[*tables.parts("ended_versions"), ended],
                   current_versions=[current])


def all_versions(tables: Snapshots) -> DataFrame:
    """Every version with the date on which it ended; null for current ones."""
    return tables.read("product_versions").join(bounded(tables.read("ended_versions")), "version_sk", "left")


def date_lines(tables: Snapshots, lines: DataFrame) -> None:
    """Store order lines with the version of their product on the order date; null if there was none.

    Versions are broadcast when their checked number allows, so the lines of a
    hot product never meet in one task.
    """
    versions = all_versions(tables).select("version_sk", F.col("source").alias("_source"), F.col("productid").alias("_id"), "valid_from", "valid_to")
    day = F.to_date("order_date")
    valid = ((F.col("source") == F.col("_source")) & (F.col("product_productid") == F.col("_id")) & (day >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (day < F.col("valid_to"))))
    dated = lines.join(bounded(versions), valid, "left").select(*lines.columns, "version_sk")
    tables.publish(order_details=[*tables.parts("order_details"), tables.write("order_details", dated)])


def sales_by_version(tables: Snapshots) -> DataFrame:
    """All versions, with the units sold while each was valid and their value at its list price."""
    sold = tables.read("order_details").filter("version_sk IS NOT NULL").groupBy("version_sk").agg(F.sum("product_quantity").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return all_versions(tables).join(sold, "version_sk", "left").select(
        "version_sk", "source", "productid", "valid_from", "valid_to", "product_name", "listprice", units.alias("units"),
        F.coalesce(units * F.col("listprice"), F.lit(0)).cast("decimal(38,4)").alias("list_value"))
