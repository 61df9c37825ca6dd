"""Forecast each product's monthly demand for a year from earlier sales.

Single products sell too few units a month to show a season or a trend, but
their company does. So the company's sales are carried on month by month (last
year's figure plus its growth over the year before), and each product gets its
share of them. How many past months the share is taken over, and how far the
forecast is damped, is chosen for each company by a backtest: the same forecast
of the year before, from what was known then, with the least absolute error.
"""

from __future__ import annotations

from itertools import product as pairs_of

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded

#: Past months over which a product's share is taken, and factors of the forecast.
WINDOWS, DAMPING = (6, 12, 24, 1200), (0.0, 0.25, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, 1.1)


def monthly_quantities(lines: DataFrame) -> DataFrame:
    """Units of each product by month, counted from year 0."""
    month = (F.year("order_date") * 12 + F.month("order_date") - 1).alias("month")
    return (lines.filter("product_productid IS NOT NULL AND order_date IS NOT NULL")
            .groupBy("source", F.col("product_productid").alias("productid"), month)
            .agg(F.coalesce(F.sum("product_quantity"), F.lit(0)).alias("quantity")))


def _between(first: int, last: int) -> Column:
    """Units in the months from ``first`` to ``last``."""
    return F.coalesce(F.sum(F.when(F.col("month").between(first, last), F.col("quantity"))), F.lit(0))


def _shares(monthly: DataFrame, year: int) -> DataFrame:
    """For each product sold before ``year`` and month of it: the forecast by each window, and last year's units."""
    start = year * 12
    past = monthly.filter(F.col("month") < start)
    sold = [_between(start - w, start - 1).alias(f"sold_{w}") for w in WINDOWS]
    seasons = [_between(start - 12 + m, start - 12 + m).alias(f"last_{m}") for m in range(12)]
    before = [_between(start - 24 + m, start - 24 + m).alias(f"before_{m}") for m in range(12)]
    products = past.groupBy("source", "productid").agg(*sold, *seasons)
    company = past.groupBy("source").agg(*[s.alias(f"all_{w}") for w, s in zip(WINDOWS, sold)],
                                         F.array(*[F.greatest(2 * s - b, F.lit(0)) for s, b in zip(seasons, before)]).alias("expected"))
    months = F.posexplode(F.array(*[f"last_{m}" for m in range(12)])).alias("month", "last_year_quantity")
    rows = products.select("source", "productid", *[f"sold_{w}" for w in WINDOWS], months).join(bounded(company), "source")
    share = [F.when(F.col(f"all_{w}") > 0, F.col(f"sold_{w}") * F.get("expected", F.col("month")) / F.col(f"all_{w}")).otherwise(0.0).alias(f"by_{w}")
             for w in WINDOWS]
    return rows.select("source", "productid", (F.col("month") + 1).alias("month"), "last_year_quantity", *share)


def _with_actual(forecasts: DataFrame, monthly: DataFrame, year: int) -> DataFrame:
    actual = (monthly.filter(F.col("month").between(year * 12, year * 12 + 11))
              .select("source", "productid", (F.col("month") - year * 12 + 1).alias("month"), F.col("quantity").alias("actual_quantity")))
    return forecasts.join(actual, ["source", "productid", "month"], "left").fillna(0, ["actual_quantity"])


def demand_forecast(monthly: DataFrame, year: int) -> DataFrame:
    """Forecast, actual and last year's units of each product sold before ``year``, for each month of it.

    ``monthly`` has the :func:`monthly_quantities`. It is read several times,
    so a stored table is best. Forecasts depend on months before ``year`` only.
    """
    known = monthly.filter(F.col("month") < year * 12)
    tried = _with_actual(_shares(known, year - 1), known, year - 1)
    options = list(pairs_of(WINDOWS, DAMPING))
    # Errors are summed as decimals, so that the choice doesn't depend on the order of rows.
    errors = [F.sum(F.abs(F.col(f"by_{w}") * d - F.col("actual_quantity")).cast("decimal(28,4)")) for w, d in options]
    chosen = tried.groupBy("source").agg(F.array(*errors).alias("errors")).select(
        "source", (F.array_position("errors", F.array_min("errors")) - 1).cast("int").alias("option"))
    values = F.array(*[F.col(f"by_{w}") * d for w, d in options])
    # A company without an earlier year takes the share over all months as it is.
    untested = options.index((WINDOWS[-1], 1.0))
    forecasts = _shares(known, year).join(bounded(chosen), "source", "left").select(
        "source", "productid", "month", F.get(values, F.coalesce("option", F.lit(untested))).alias("forecast_quantity"), "last_year_quantity")
    return _with_actual(forecasts, monthly, year).select(
        "source", "productid", "month", "forecast_quantity", F.col("actual_quantity").cast("bigint"), F.col("last_year_quantity").cast("bigint"))
