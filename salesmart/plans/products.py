"""Product dimension: conform three companies' products into one table.

AW keeps products in a normalised catalogue (product, inventory per
location, subcategory with its category name); NW has a flat product list
with a category lookup; AC exports one product file. Each is mapped to the
same nine columns, refused rows go to a rejects table with a reason, and the
union is loaded with one surrogate key per (source, product id).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.operators.keys import max_key, number_written_rows
from salesmart.schemas import PRODUCT_COLUMNS
from salesmart.sources.extracts import Extracts
from salesmart.sources.store import TableStore

_MONEY = "decimal(19,4)"


def _zero_money() -> F.Column:
    return F.lit(0).cast(_MONEY)


def _conformed(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("productid").cast("bigint"), F.col("name").cast("string"),
        F.col("color").cast("string"), F.col("standardcost").cast(_MONEY),
        F.col("listprice").cast(_MONEY), F.col("quantity").cast("bigint"),
        F.col("subcategory").cast("string"), F.col("category").cast("string"),
        F.col("source").cast("string"))


def aw_accept_condition() -> F.Column:
    return F.col("Name").isNotNull() & F.col("StandardCost").isNotNull() & F.col("ListPrice").isNotNull()


def product_hierarchy_stock(product: DataFrame, inventory: DataFrame, subcategory: DataFrame) -> DataFrame:
    """AW products with stock summed over locations and subcategory/category names.

    Stock is aggregated per product before the join (one row per product
    leaves the aggregation), so the inventory table is never joined row by
    row. A subcategory whose category is unknown gives no names at all.
    """
    stock = (inventory.groupBy("ProductID")
             .agg(F.sum("Quantity").alias("stock")))
    names = (subcategory.filter(F.col("CategoryName").isNotNull())
             .select("ProductSubcategoryID", F.col("Name").alias("subcategory"),
                     F.col("CategoryName").alias("category")))
    accepted = product.filter(aw_accept_condition())
    out = (accepted
           .join(stock, "ProductID", "left")
           .join(bounded(names), "ProductSubcategoryID", "left")
           .select(F.col("ProductID").alias("productid"), F.col("Name").alias("name"),
                   F.col("Color").alias("color"), F.col("StandardCost").alias("standardcost"),
                   F.col("ListPrice").alias("listprice"),
                   F.coalesce(F.col("stock"), F.lit(0)).alias("quantity"),
                   "subcategory", "category", F.lit("AW").alias("source")))
    return _conformed(out)


def product_category_lookup(products: DataFrame, categories: DataFrame) -> DataFrame:
    """NW products with their category name; no colour, cost or subcategory."""
    names = categories.select("CategoryID", F.col("CategoryName").alias("category"))
    out = (products.filter(F.col("UnitsInStock").isNotNull())
           .join(bounded(names), "CategoryID", "left")
           .select(F.col("ProductID").alias("productid"), F.col("ProductName").alias("name"),
                   F.lit(None).alias("color"), _zero_money().alias("standardcost"),
                   F.col("UnitPrice").alias("listprice"), F.col("UnitsInStock").alias("quantity"),
                   F.lit(None).alias("subcategory"), "category", F.lit("NW").alias("source")))
    return _conformed(out)


def product_flat(product: DataFrame) -> DataFrame:
    """AC export products renamed to warehouse columns; no cost or subcategory."""
    out = (product.filter(F.col("quantity").isNotNull())
           .select(F.col("id").alias("productid"), "name", "color",
                   _zero_money().alias("standardcost"), F.col("unit_price").alias("listprice"),
                   "quantity", F.lit(None).alias("subcategory"),
                   F.col("Category").alias("category"), F.lit("AC").alias("source")))
    return _conformed(out)


def refused_products(aw_product: DataFrame, nw_products: DataFrame, ac_product: DataFrame) -> DataFrame:
    """Source products the dimension refuses, with source and reason."""
    aw = (aw_product.filter(~aw_accept_condition())
          .select(F.lit("AW").alias("source"), F.col("ProductID").alias("productid"),
                  F.lit("missing_attribute").alias("reason")))
    nw = (nw_products.filter(F.col("UnitsInStock").isNull())
          .select(F.lit("NW").alias("source"), F.col("ProductID").alias("productid"),
                  F.lit("missing_stock").alias("reason")))
    ac = (ac_product.filter(F.col("quantity").isNull())
          .select(F.lit("AC").alias("source"), F.col("id").alias("productid"),
                  F.lit("missing_stock").alias("reason")))
    return aw.unionByName(nw).unionByName(ac)


def conformed_products(src: Extracts) -> DataFrame:
    """The union of the three companies' accepted products, unprefixed."""
    return (product_hierarchy_stock(src.aw_product, src.aw_inventory, src.aw_subcategory)
            .unionByName(product_category_lookup(src.nw_products, src.nw_categories))
            .unionByName(product_flat(src.ac_product)))


def with_product_prefix(conformed: DataFrame) -> DataFrame:
    """Warehouse column names: product_ + name, source as product_source."""
    return conformed.select(*[F.col(c).alias(f"product_{c}") for c in PRODUCT_COLUMNS])


DIM_PRODUCT_KEY = ["product_source", "product_productid"]
DIM_PRODUCT_COLUMNS = ["product_sk", "product_productid", "product_name", "product_color",
                       "product_standardcost", "product_listprice", "product_category",
                       "product_subcategory", "product_quantity", "product_source"]


def one_row_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one row per key within a batch: the lowest attribute tuple wins.

    ``min`` over a struct of the attributes is a partial aggregate, so a key
    repeated many times is reduced map-side before the shuffle.
    """
    attrs = [c for c in rows.columns if c not in keys]
    return (rows.groupBy(*keys).agg(F.min(F.struct(*attrs)).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in attrs]))


@dataclass
class LoadCounts:
    table_name: str
    inserted: int
    skipped: int
    rejected: int


def load_keyed_dimension(store: TableStore, table: str, rows: DataFrame, keys: list[str], sk: str,
                         columns: list[str]) -> tuple[int, int]:
    """Insert the rows whose key is absent, numbered after the table's largest key.

    New rows are staged first, then numbered from the staged files (so the
    numbering is fixed even if tasks rerun) and appended. Returns
    (inserted, skipped); on a first load into an empty table the keys are
    exactly 1..N.
    """
    if store.exists(table):
        existing = store.read(table)
        start = max_key(existing, sk)
        new_rows = rows.join(existing.select(*keys).distinct(), keys, "left_anti")
    else:
        existing, start, new_rows = None, 0, rows
    batch = store.stage(new_rows, table)
    inserted = batch.count()
    keyed = number_written_rows(batch, sk, start=start).select(*columns)
    if existing is None:
        store.overwrite(keyed, table)
        return inserted, 0
    if inserted:
        keyed.write.mode("append").parquet(store.path(table))
    return inserted, rows.count() - inserted


def load_dim_product(store: TableStore, src: Extracts) -> LoadCounts:
    """Load the product dimension; a rerun inserts nothing and keeps every key.

    New (source, product id) rows get keys after the largest key already in
    the table; rows already present are skipped (the existing row wins).
    Refused products go to ``product_rejects`` with a reason.
    """
    accepted = one_row_per_key(with_product_prefix(conformed_products(src)), DIM_PRODUCT_KEY)
    rejected = refused_products(src.aw_product, src.nw_products, src.ac_product)
    store.insert_absent(rejected, "product_rejects", ["source", "productid", "reason"])
    inserted, skipped = load_keyed_dimension(store, "product", accepted, DIM_PRODUCT_KEY, "product_sk",
                                             DIM_PRODUCT_COLUMNS)
    return LoadCounts("product", inserted, skipped, rejected.count())
