"""Product and category reports over the star schema.

The reports rank products by "total quantity": the all-time quantity sold of
the line's product id, pooled over the three companies, and "total value":
that quantity times one line's price. A report keeps one line per product
name (the one with the largest total quantity, then value) and shows the top
ten. Instead of computing these per line and sorting the whole fact, the
jobs first reduce the fact to one row per (product key, product id) with the
line count, quantity sum and price range; all later steps run on that small
table. The partial aggregation happens map-side, so the hot product costs no
more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.operators.ranking import top_k, top_k_per_group

TOP_K = 10
_VALUE = "decimal(38,4)"


def _year() -> Column:
    return F.year("order_date").cast("int")


def ordered_in(year: int) -> Column:
    """Lines ordered in ``year``, as a range on order_date, which the Parquet reader can test itself."""
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp_ntz")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp_ntz")
    return (F.col("order_date") >= start) & (F.col("order_date") < end)


def product_line_stats(lines: DataFrame, by: list[Column] | None = None) -> DataFrame:
    """One row per (by..., product_sk, product_productid): lines, quantity, price range."""
    by = by or []
    return (lines.groupBy(*by, "product_sk", "product_productid")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("product_quantity").alias("quantity"),
                 F.max("product_listprice").alias("price_max"),
                 F.min("product_listprice").alias("price_min")))


def totals_per_id(stats: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total quantity per product id (and ``by``), 0 when every quantity is null."""
    by = by or []
    return (stats.filter(F.col("product_productid").isNotNull())
            .groupBy(*by, "product_productid")
            .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("total_quantity")))


def _best_value(total: Column) -> Column:
    """The largest total x price over a group's lines, from its price range."""
    return F.when(total >= 0, total * F.col("price_max")).otherwise(total * F.col("price_min")).cast(_VALUE)


def _names(product: DataFrame) -> DataFrame:
    return bounded(product.select("product_sk", "product_name", "product_category"))


def ranked_names(candidates: DataFrame, product: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per (by..., product_name): the best (total_quantity, total_value) pair.

    ``candidates`` has product_sk, total_quantity and total_value; a null key
    gives the null name, which competes like any other name.
    """
    by = by or []
    named = candidates.join(_names(product), "product_sk", "left")
    best = F.max(F.struct("total_quantity", "total_value")).alias("best")
    return (named.groupBy(*by, "product_name").agg(best)
            .select(*by, "product_name", "best.total_quantity", "best.total_value"))


def report_order() -> list[Column]:
    """Total quantity desc, total value desc, name asc; nulls last throughout."""
    return [F.col("total_quantity").desc_nulls_last(), F.col("total_value").desc_nulls_last(),
            F.col("product_name").asc_nulls_last()]


REPORT_COLUMNS = ["rank", "product_name", "total_quantity", "total_value"]


def _candidates(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Attach each stats row's total quantity (summed over ``keys``) and best value.

    The total is a window sum over the small statistics table, which holds
    at most one row per company for a product id, so the fact is scanned
    once and no window ever sees more than a handful of rows.
    """
    w = Window.partitionBy(*keys)
    total = F.when(F.col("product_productid").isNotNull(),
                   F.coalesce(F.sum("quantity").over(w), F.lit(0))).cast("bigint")
    return (stats.withColumn("total_quantity", total)
            .withColumn("total_value", _best_value(F.col("total_quantity"))))


def top_products(lines: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-selling distinct product names with all-time totals."""
    return top_products_from_stats(product_line_stats(lines), product, k)


def top_products_from_stats(stats: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-k report from per-(product_sk, product_productid) line statistics.

    The statistics merge by sum, max and min, so they can be kept up to date
    incrementally (for example by a streaming aggregation) and the report
    recomputed from them at any time.
    """
    cands = _candidates(stats, ["product_productid"])
    return top_k(ranked_names(cands, product), report_order(), k).select(*REPORT_COLUMNS)


def top_products_for_year(lines: DataFrame, product: DataFrame, year: int, k: int = TOP_K) -> DataFrame:
    """The top-k among lines ordered in ``year``; totals stay all-time."""
    stats = product_line_stats(lines, [_year().alias("year")])
    cands = _candidates(stats, ["product_productid"]).filter(F.col("year") == year)
    return top_k(ranked_names(cands, product), report_order(), k).select(*REPORT_COLUMNS)


def top_products_every_year(lines: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The per-year top-k (all-time totals) for every order year, in one job."""
    stats = product_line_stats(lines, [_year().alias("year")])
    cands = _candidates(stats, ["product_productid"]).filter(F.col("year").isNotNull())
    ranked = ranked_names(cands, product, ["year"])
    return top_k_per_group(ranked, ["year"], report_order(), k).select("year", *REPORT_COLUMNS)


def top_products_period_totals(lines: DataFrame, product: DataFrame, year: int,
                               k: int = TOP_K) -> DataFrame:
    """The top-k for ``year`` with totals counted over that year's lines only."""
    in_year = lines.filter(ordered_in(year))
    stats = product_line_stats(in_year)
    cands = _candidates(stats, ["product_productid"])
    return top_k(ranked_names(cands, product), report_order(), k).select(*REPORT_COLUMNS)


def top_products_by_source(lines: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top-k with totals kept apart per company (source, product id)."""
    cands = _candidates(product_line_stats(lines, [F.col("source")]), ["source", "product_productid"])
    return top_k(ranked_names(cands, product), report_order(), k).select(*REPORT_COLUMNS)


def resort_top_products(top: DataFrame, by: str | None) -> DataFrame:
    """Re-rank a top-k table ascending by ``by`` (nulls last); ties keep their rank.

    Sorting happens after the top k are chosen, so the set of names stays.
    Any ``by`` other than total_quantity or total_value keeps the order.
    """
    if by not in ("total_quantity", "total_value"):
        return top.select(*REPORT_COLUMNS)
    w = Window.orderBy(F.col(by).asc_nulls_last(), F.col("rank").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "product_name", "total_quantity", "total_value")


def sales_lines(lines: DataFrame, product: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per fact line: order, product name and category, all-time totals and order year.

    ``totals`` are the :func:`totals_per_id` of the lines. Its size is checked
    before the join, so a stored table saves a second pass over the lines.
    """
    if totals is None:
        totals = totals_per_id(product_line_stats(lines))
    return (lines.join(bounded(totals), "product_productid", "left")
            .join(_names(product), "product_sk", "left")
            .select("order_details_sk", "order_id", "source", "product_name", "product_category",
                    "total_quantity",
                    (F.col("total_quantity") * F.col("product_listprice")).cast(_VALUE).alias("total_value"),
                    _year().alias("year")))


def category_order() -> list[Column]:
    return [F.col("lines").desc(), F.col("product_category").asc()]



def _category_lines(lines: DataFrame, product: DataFrame, by: list[Column] | None = None) -> DataFrame:
    by = by or []
    per_key = lines.groupBy(*by, "product_sk").agg(F.count(F.lit(1)).alias("n"))
    keys = [c for c in per_key.columns if c not in ("product_sk", "n")]
    return (per_key.join(_names(product), "product_sk", "inner")
            .filter(F.col("product_category").isNotNull())
            .groupBy(*keys, "product_category").agg(F.sum("n").alias("lines")))


def _with_share(top: DataFrame, by: list[str]) -> DataFrame:
    w = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    return top.withColumn("share", (F.col("lines") / F.sum("lines").over(w)).cast("double"))


def top_categories(lines: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k categories with the most order lines, with each one's share of the k."""
    ranked = top_k(_category_lines(lines, product), category_order(), k)
    return _with_share(ranked, []).select("rank", "product_category", "lines", "share")


def top_categories_for_year(lines: DataFrame, product: DataFrame, year: int, k: int = TOP_K) -> DataFrame:
    """The category pie within one order year."""
    return top_categories(lines.filter(ordered_in(year)), product, k)


def top_categories_every_year(lines: DataFrame, product: DataFrame, k: int = TOP_K) -> DataFrame:
    """The per-year category pie for every order year, in one job."""
    per_year = _category_lines(lines, product, [_year().alias("year")]).filter(F.col("year").isNotNull())
    ranked = top_k_per_group(per_year, ["year"], category_order(), k)
    return _with_share(ranked, ["year"]).select("year", "rank", "product_category", "lines", "share")


def sales_years(lines: DataFrame) -> DataFrame:
    """The order years that have sales (a null order date gives one null year)."""
    return lines.select(_year().alias("year")).distinct()


def product_year_stack(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Stacked bar height per (name, year) as drawn, beside the true quantity sold.

    The drawn height adds the product id's all-time total once per line, so
    it is lines x total per (key, id), summed per name and year. The height
    is a decimal, since it grows with the square of the sales.
    """
    stats = _candidates(product_line_stats(lines, [_year().alias("year")]), ["product_productid"])
    named = (stats.join(_names(product), "product_sk", "inner")
             .filter(F.col("product_name").isNotNull()))
    return (named.groupBy("product_name", "year")
            .agg(F.sum(F.col("n_lines").cast("decimal(18,0)") * F.col("total_quantity").cast("decimal(18,0)")).alias("bar_height"),
                 F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("quantity")))


def monthly_revenue_by_source(lines: DataFrame) -> DataFrame:
    """Order lines, units and revenue per company and calendar month.

    Revenue is quantity x line price over lines where both are present;
    lines of orders without detail count as lines with no units.
    """
    revenue = F.col("product_quantity") * F.col("product_listprice")
    return (lines.filter(F.col("order_date").isNotNull())
            .groupBy("source", _year().alias("year"), F.month("order_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("product_quantity"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.sum(revenue), F.lit(0)).cast(_VALUE).alias("revenue")))


def price_changes(lines: DataFrame) -> DataFrame:
    """Products sold at more than one line price within a year, with the price range.

    The top-ten value multiplies a product's total by one line's price; this
    report shows where that choice matters. One aggregate per (source,
    product id, year), combined map-side.
    """
    priced = lines.filter(F.col("product_productid").isNotNull() & F.col("product_listprice").isNotNull()
                          & F.col("order_date").isNotNull())
    return (priced.groupBy("source", "product_productid", _year().alias("year"))
            .agg(F.count_distinct("product_listprice").alias("prices"),
                 F.min("product_listprice").alias("price_min"),
                 F.max("product_listprice").alias("price_max"),
                 F.count(F.lit(1)).alias("lines"))
            .filter(F.col("prices") > 1))
