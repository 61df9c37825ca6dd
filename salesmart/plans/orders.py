"""Order fact: conform three companies' order lines into one fact table.

NW and AW keep order headers and detail lines apart; a header with no lines
stays as one line with no product. AC exports orders and items as files with
the dates as text and prices only in the product file, so its lines take the
catalogue price, drop out when the product is unknown, and are refused (kept
in a rejects table with the offending text) when a date cannot be read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import is_bad_export_timestamp, parse_export_timestamp
from salesmart.operators.joins import bounded, dealt_by_key
from salesmart.schemas import ORDER_LINE_COLUMNS
from salesmart.sources.extracts import Extracts

_LINE_TYPES = {
    "order_id": "bigint", "product_quantity": "bigint", "product_listprice": "decimal(19,4)",
    "order_date": "timestamp_ntz", "shipping_date": "timestamp_ntz", "product_productid": "bigint",
    "employee_employeeid": "bigint", "customer_id": "string", "source": "string",
}


def _typed_lines(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast(_LINE_TYPES[c]).alias(c) for c in ORDER_LINE_COLUMNS])


def order_lines_nw(orders: DataFrame, details: DataFrame) -> DataFrame:
    """NW headers left-joined to their lines; discount is not carried."""
    lines = details.select("OrderID", "ProductID", "UnitPrice", "Quantity")
    out = (orders.select("OrderID", "CustomerID", "EmployeeID", "OrderDate", "ShippedDate")
           .join(lines, "OrderID", "left")
           .select(F.col("OrderID").alias("order_id"), F.col("Quantity").alias("product_quantity"),
                   F.col("UnitPrice").alias("product_listprice"), F.col("OrderDate").alias("order_date"),
                   F.col("ShippedDate").alias("shipping_date"), F.col("ProductID").alias("product_productid"),
                   F.col("EmployeeID").alias("employee_employeeid"), F.col("CustomerID").alias("customer_id"),
                   F.lit("NW").alias("source")))
    return _typed_lines(out)


def order_lines_aw(header: DataFrame, detail: DataFrame) -> DataFrame:
    """AW headers left-joined to their lines, with the salesperson as employee."""
    lines = detail.select("SalesOrderID", "ProductID", "UnitPrice", "OrderQty")
    out = (header.select("SalesOrderID", "CustomerID", "SalesPersonID", "OrderDate", "ShipDate")
           .join(lines, "SalesOrderID", "left")
           .select(F.col("SalesOrderID").alias("order_id"), F.col("OrderQty").alias("product_quantity"),
                   F.col("UnitPrice").alias("product_listprice"), F.col("OrderDate").alias("order_date"),
                   F.col("ShipDate").alias("shipping_date"), F.col("ProductID").alias("product_productid"),
                   F.col("SalesPersonID").alias("employee_employeeid"),
                   F.col("CustomerID").cast("string").alias("customer_id"),
                   F.lit("AW").alias("source")))
    return _typed_lines(out)


def ac_joined_lines(order: DataFrame, item: DataFrame, product: DataFrame) -> DataFrame:
    """AC orders x items x catalogue prices, with the date texts still raw."""
    prices = product.select(F.col("id").alias("prod_id"), "unit_price")
    return (order.select(F.col("id").alias("order_id"), "cust_id", "sales_rep", "order_date")
            .join(item.select(F.col("id").alias("order_id"), "line_id", "prod_id", "quantity", "ship_date"),
                  "order_id", "inner")
            .join(bounded(prices), "prod_id", "inner"))


def _ac_reason() -> F.Column:
    return (F.when(F.col("order_date").isNull() | is_bad_export_timestamp("order_date"),
                   F.lit("bad_order_date"))
            .when(is_bad_export_timestamp("ship_date"), F.lit("bad_ship_date")))


def order_lines_ac(order: DataFrame, item: DataFrame, product: DataFrame) -> DataFrame:
    """AC lines with parsed dates; refused lines are left out (see ``refused_ac_lines``)."""
    joined = ac_joined_lines(order, item, product)
    out = (joined.filter(_ac_reason().isNull())
           .select("order_id", F.col("quantity").alias("product_quantity"),
                   F.col("unit_price").alias("product_listprice"),
                   parse_export_timestamp("order_date").alias("order_date"),
                   parse_export_timestamp("ship_date").alias("shipping_date"),
                   F.col("prod_id").alias("product_productid"),
                   F.col("sales_rep").alias("employee_employeeid"),
                   F.col("cust_id").cast("string").alias("customer_id"),
                   F.lit("AC").alias("source")))
    return _typed_lines(out)


def refused_ac_lines(order: DataFrame, item: DataFrame, product: DataFrame) -> DataFrame:
    """AC lines whose date text cannot be read, with the reason and the text.

    Few dates are bad, so the orders and items that have one are looked up
    on their own, and the rest of the files is not shuffled for them.
    """
    bad_order = F.coalesce(F.col("order_date").isNull() | is_bad_export_timestamp("order_date"), F.lit(False))
    bad_items = item.filter(is_bad_export_timestamp("ship_date"))
    joined = (ac_joined_lines(bounded(order.filter(bad_order)), item, product)
              .unionByName(ac_joined_lines(order.filter(~bad_order), bounded(bad_items), product)))
    return (joined.withColumn("reason", _ac_reason()).filter(F.col("reason").isNotNull())
            .select(F.col("order_id").cast("bigint"), F.col("line_id").cast("bigint"),
                    F.col("prod_id").cast("bigint").alias("product_productid"), "reason",
                    F.when(F.col("reason") == "bad_order_date", F.col("order_date"))
                    .otherwise(F.col("ship_date")).alias("raw_text")))


#: Each company's orders and their lines: the table, and its column with the order's id.
ORDER_TABLES = {"AC": (("ac_sales_order", "id"), ("ac_sales_order_item", "id")),
                "NW": (("nw_orders", "OrderID"), ("nw_order_details", "OrderID")),
                "AW": (("aw_order_header", "SalesOrderID"), ("aw_order_detail", "SalesOrderID"))}


def order_ids(src: Extracts) -> dict[str, DataFrame]:
    """The ids (``order_id``) of each company's orders."""
    return {source: getattr(src, table).select(F.col(key).alias("order_id")) for source, ((table, key), _) in ORDER_TABLES.items()}


def only_orders(src: Extracts, orders: DataFrame) -> Extracts:
    """``src`` with no orders, and no lines, but those of ``orders`` (source, order_id), which are few."""
    tables = dict(src.tables)
    for source, of_source in ORDER_TABLES.items():
        ids = F.broadcast(orders.filter(F.col("source") == source).select("order_id"))
        for table, key in of_source:
            tables[table] = getattr(src, table).join(ids, F.col(key).eqNullSafe(F.col("order_id")), "left_semi")
    return Extracts(src.spark, src.root, src.formats, tables)


def order_lines_by_source(src: Extracts, dealt: bool = True) -> dict[str, DataFrame]:
    """The fact's rows, those of each company on their own.

    Large files are dealt out for the joins. Whoever reads only columns of the
    orders does without that (``dealt=False``): their joins drop out.
    """
    deal = dealt_by_key if dealt else lambda heads, lines, *_: (heads, lines)
    joined = {source: deal(getattr(src, heads), getattr(src, lines), key_of_head, key_of_line)
              for source, ((heads, key_of_head), (lines, key_of_line)) in ORDER_TABLES.items()}
    return {"AC": order_lines_ac(*joined["AC"], src.ac_product), "NW": order_lines_nw(*joined["NW"]), "AW": order_lines_aw(*joined["AW"])}


def all_order_lines(src: Extracts, dealt: bool = True) -> DataFrame:
    """The fact's rows: AC, NW and AW lines together, as a multiset."""
    return reduce(DataFrame.unionByName, order_lines_by_source(src, dealt).values())


def all_refused_lines(src: Extracts) -> DataFrame:
    return refused_ac_lines(src.ac_sales_order, src.ac_sales_order_item, src.ac_product)


def export_file_report(src: Extracts) -> DataFrame:
    """Rows per AC export file and how many of its date texts are bad or null.

    One aggregate per file; the three single-row results are stacked.
    """
    def counted(df: DataFrame, name: str, date_col: str | None) -> DataFrame:
        if date_col is None:
            return df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows",
                F.lit(0).cast("bigint").alias("bad_dates"), F.lit(0).cast("bigint").alias("null_dates"))
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(is_bad_export_timestamp(date_col)).alias("bad_dates"),
            F.count_if(F.col(date_col).isNull()).alias("null_dates"),
        ).select(F.lit(name).alias("table_name"), "rows", "bad_dates", "null_dates")

    return (counted(src.ac_product, "ac_product", None)
            .unionByName(counted(src.ac_sales_order, "ac_sales_order", "order_date"))
            .unionByName(counted(src.ac_sales_order_item, "ac_sales_order_item", "ship_date")))


LATE_AFTER_DAYS = 30


def late_order_headers(header: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """AW order headers that reached the extract more than ``days`` after shipping.

    The lag is counted from the ship date, or from the order date when the
    order has not shipped. Copies of a header appear once. Late headers are
    why incremental loads skip orders already loaded instead of trusting
    arrival order.
    """
    since = F.coalesce(F.col("ShipDate"), F.col("OrderDate"))
    lag = F.datediff(F.to_date("ModifiedDate"), F.to_date(since))
    return (header.select(F.col("SalesOrderID").alias("order_id"), F.col("OrderDate").alias("order_date"),
                          F.col("ShipDate").alias("shipping_date"), F.col("ModifiedDate").alias("arrived"),
                          lag.alias("lag_days"))
            .filter(F.col("lag_days") > days)
            .distinct())
