"""How likely each customer is to order again in the next quarter.

A customer orders at a steady rate of its own, which is known the better the
more it has ordered. With ``n`` orders in the last ``w`` quarters, the chance of
none in the next one is ``((b + w) / (b + w + 1)) ** (a + n)``, where a and b say
what is expected of a customer nothing is known about. How far to look back, and
a and b, are chosen by a backtest on the four quarters before.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.people import customer_number

#: Quarters to look back, and choices of a and b.
WINDOWS, EXPECTED, WEIGHT = (4, 8, 20), (0.0, 0.1, 0.3, 1.0), (0.0, 1.0, 3.0)
BACKTESTS = 4


def quarterly_orders(lines: DataFrame) -> DataFrame:
    """Orders of each customer by quarter, counted from year 0. Lines without a customer or an order date are left out."""
    quarter = (F.year("order_date") * 4 + F.quarter("order_date") - 1).alias("quarter")
    orders = (lines.filter("customer_id IS NOT NULL AND order_date IS NOT NULL")
              .select("source", customer_number().alias("customer_id"), quarter, "order_id").distinct())
    return orders.groupBy("source", "customer_id", "quarter").agg(F.count(F.lit(1)).alias("orders"))


def _known(quarterly: DataFrame, quarter: int) -> DataFrame:
    """For each customer who ordered before ``quarter``: orders in each window before it, and whether it ordered in it."""
    recent = [F.coalesce(F.sum(F.when(F.col("quarter").between(quarter - w, quarter - 1), F.col("orders"))), F.lit(0)).alias(f"last_{w}") for w in WINDOWS]
    return (quarterly.filter(F.col("quarter") <= quarter).groupBy("source", "customer_id")
            .agg(F.min("quarter").alias("first"), (F.max("quarter") == quarter).alias("ordered_again"), *recent)
            .filter(F.col("first") < quarter).drop("first"))


def _chance(w: int, a: float, b: float) -> Column:
    return 1 - F.pow(F.lit((b + w) / (b + w + 1)), F.col(f"last_{w}") + a)


def returning_customers(quarterly: DataFrame, year: int, quarter: int) -> DataFrame:
    """source, customer_id, probability and ordered_again for each customer who ordered before the given quarter (1 to 4).

    ``quarterly`` has the :func:`quarterly_orders`. It is read several times,
    so a stored table is best. Probabilities depend on earlier quarters only.
    """
    now = year * 4 + quarter - 1
    options = list(product(WINDOWS, EXPECTED, WEIGHT))
    tried = reduce(DataFrame.unionByName, [_known(quarterly, now - k) for k in range(1, BACKTESTS + 1)])
    # Errors are summed as decimals, so that the choice doesn't depend on the order of rows.
    errors = tried.agg(*[F.sum(F.pow(_chance(*o) - F.col("ordered_again").cast("int"), F.lit(2)).cast("decimal(28,10)")) for o in options]).first()
    # Customers without an earlier quarter leave nothing to test on; then the first option is as good as any.
    best = min(range(len(options)), key=lambda i: (errors[i] is not None and errors[i], i))
    return _known(quarterly, now).select("source", "customer_id", _chance(*options[best]).alias("probability"), "ordered_again")
