"""All totals and subtotals of a stored warehouse by year, company, category and country."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.plans.sales import revenue

LABELS = ["year", "source", "category", "country"]
# An order has one source, so only the other labels can differ within it.
_WITHIN = [label for label in LABELS if label != "source"]
_SUBSETS = [list(s) for n in range(len(_WITHIN) + 1) for s in combinations(_WITHIN, n)]


def _is_first(sets: Column, row: Column, i: Column, labels: list[str]) -> Column:
    """1 if no row of the order before row ``i`` has the same values of ``labels``, else 0."""
    def same(other: Column) -> Column:
        return reduce(and_, [other[label].eqNullSafe(row[label]) for label in labels], F.lit(True))
    return (~F.exists(F.slice(sets, F.lit(1), i), same)).cast("int")


def _has_exactly(kept: dict[str, Column], subset: list[str]) -> Column:
    """Whether a level has the labels of ``subset`` and no others, apart from the source."""
    return reduce(and_, [kept[label] if label in subset else ~kept[label] for label in _WITHIN])


def dashboard_cube(details: DataFrame, product: DataFrame, employee: DataFrame) -> DataFrame:
    """Distinct orders, units and revenue for every subset of the labels; ``level`` names the labels that a row has.

    A cube with a distinct count repeats every line 16 times. Here, each order
    becomes the list of its different sets of labels. Very many orders share a
    list, so each list is looked at once, with its number of orders: a set is
    marked for every subset of labels for which it is the list's first one, and
    the marks add up to distinct orders at that level. The few combinations of
    labels that are left then go through the cube.
    """
    categories = bounded(product.select("product_sk", F.col("product_category").alias("category")))
    countries = bounded(employee.select("employee_sk", F.col("employee_country").alias("country")))
    lines = details.select(F.year("order_date").cast("int").alias("year"), "source", "order_id", "product_sk", "employee_sk", "product_quantity",
                           "product_listprice").join(categories, "product_sk", "left").join(countries, "employee_sk", "left")
    values = lines.groupBy(*LABELS).agg(F.sum("product_quantity").alias("units"), revenue().alias("revenue"))
    orders = lines.groupBy("source", "order_id").agg(F.sort_array(F.collect_set(F.struct(*_WITHIN))).alias("sets"))
    lists = orders.groupBy("source", "sets").agg(F.count(F.lit(1)).alias("orders"))
    marks = [f"first_{i}" for i in range(len(_SUBSETS))]
    marked = F.transform("sets", lambda row, i: F.struct(row.alias("row"), *[
        (F.col("orders") * _is_first(F.col("sets"), row, i, subset)).alias(mark) for mark, subset in zip(marks, _SUBSETS)]))
    rows = (lists.select("source", F.explode(marked).alias("m")).select("source", "m.row.*", *[f"m.{mark}" for mark in marks])
            .unionByName(values, allowMissingColumns=True))
    sums = [F.sum(c).alias(c) for c in ("units", "revenue", *marks)]
    cube = rows.groupBy(*LABELS).agg(*sums).cube(*LABELS).agg(*sums, F.grouping_id().alias("without"))

    bit = {label: 1 << (len(LABELS) - 1 - i) for i, label in enumerate(LABELS)}
    kept = {label: F.col("without").bitwiseAND(bit[label]) == 0 for label in LABELS}
    count = F.coalesce(*[F.when(_has_exactly(kept, subset), F.col(mark)) for mark, subset in zip(marks, _SUBSETS)])
    level = F.concat_ws(",", *[F.when(kept[label], F.lit(label)) for label in LABELS])
    return cube.select(level.alias("level"), *LABELS, count.cast("bigint").alias("orders"), F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
                       F.coalesce("revenue", F.lit(0)).cast("decimal(38,4)").alias("revenue"))
