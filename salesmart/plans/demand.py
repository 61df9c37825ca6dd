"""Monthly demand regression per product.

Rows are (product, calendar month) with all years pooled: the quantity sold
and the revenue. A seeded hash split keeps about 20% of rows for testing;
features are min-max scaled with bounds from the training rows; an
ordinary least-squares fit (MLlib's normal-equation solver, no penalty)
predicts the quantity. Revenue contains the target, so the model explains
the data rather than forecasting it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.operators.sampling import flag_test_rows
from salesmart.plans.segments import min_max, scaled

FEATURES = ["product_sk", "order_month", "total_price"]
TARGET = "product_quantity"
SPLIT_SEED = 42
TEST_FRACTION = 0.2

_REQUIRED = ["order_date", "product_quantity", "product_listprice", "product_sk",
             "employee_employeeid", "customer_id"]


def monthly_product_features(lines: DataFrame) -> DataFrame:
    """Per (product_sk, month 1-12): quantity and revenue of complete lines."""
    complete = lines.na.drop("any", subset=_REQUIRED)
    return (complete.groupBy("product_sk", F.month("order_date").cast("int").alias("order_month"))
            .agg(F.sum("product_quantity").cast("bigint").alias("product_quantity"),
                 F.sum(F.col("product_quantity") * F.col("product_listprice"))
                 .cast("decimal(38,4)").alias("total_price")))


def target_correlation(features: DataFrame) -> DataFrame:
    """Pearson r of each column with the quantity; null for a constant column."""
    cols = ["product_sk", "order_month", "product_quantity", "total_price"]
    y = F.col(TARGET).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.stddev_samp(y).alias("sy")]
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.covar_samp(x, y).alias(f"v_{c}"), F.stddev_samp(x).alias(f"s_{c}")]
    one = features.agg(*aggs)
    defined = (F.col("n") >= 2) & (F.col("sy") > 0)
    guarded = [F.when(defined & (F.col(f"s_{c}") > 0),
                      F.lit(1.0) if c == TARGET else F.col(f"v_{c}") / (F.col(f"s_{c}") * F.col("sy"))).alias(c) for c in cols]
    stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
    return one.select(*guarded).select(F.expr(f"stack({len(cols)}, {stacked}) AS (feature, correlation)"))


def demand_split(features: DataFrame, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Flag about ``test_fraction`` of rows as test, by a hash of the row key."""
    return flag_test_rows(features, ["product_sk", "order_month"], seed, test_fraction)


@dataclass
class DemandModel:
    intercept: float
    coefficients: dict[str, float]
    predictions: DataFrame


def fit_demand(split: DataFrame) -> DemandModel:
    """Least squares of quantity on train-scaled features; score every row."""
    train = split.filter(~F.col("is_test"))
    bounds = min_max(train, FEATURES)
    scaled_rows = split.select("product_sk", "order_month", TARGET, "is_test",
                               *[scaled(c, *bounds[c]).alias(f"x_{c}") for c in FEATURES])
    xcols = [f"x_{c}" for c in FEATURES]
    assembled = VectorAssembler(inputCols=xcols, outputCol="_x").transform(scaled_rows)
    lr = LinearRegression(featuresCol="_x", labelCol=TARGET, predictionCol="predicted_quantity",
                          solver="normal", regParam=0.0, elasticNetParam=0.0,
                          standardization=False, fitIntercept=True)
    model = lr.fit(assembled.filter(~F.col("is_test")))
    coefs = dict(zip(FEATURES, (float(v) for v in model.coefficients)))
    predicted = F.lit(float(model.intercept))
    for c in FEATURES:
        predicted = predicted + F.lit(coefs[c]) * F.col(f"x_{c}")
    predictions = scaled_rows.select("product_sk", "order_month", TARGET, "is_test",
                                     predicted.alias("predicted_quantity"))
    return DemandModel(float(model.intercept), coefs, predictions)


def coefficients_frame(model: DemandModel, spark) -> DataFrame:
    rows = [("intercept", model.intercept)] + [(c, model.coefficients[c]) for c in FEATURES]
    return spark.createDataFrame(rows, "term string, coefficient double")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Test-set MSE and R squared (null when the test quantities are constant)."""
    test = predictions.filter(F.col("is_test"))
    y = F.col(TARGET).cast("double")
    res = y - F.col("predicted_quantity")
    one = test.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(res * res).alias("mse"),
                   F.sum(res * res).alias("ss_res"), F.var_pop(y).alias("var"))
    return one.select("mse",
                      F.when(F.col("var") > 0, 1 - F.col("ss_res") / (F.col("var") * F.col("test_rows")))
                      .alias("r2"),
                      F.col("test_rows").cast("bigint"))


def actual_vs_predicted(features: DataFrame, predictions: DataFrame, products: int = 5) -> DataFrame:
    """Monthly actual and predicted quantity of the ``products`` smallest product keys."""
    first = features.select("product_sk").distinct().orderBy("product_sk").limit(products)
    return (predictions.join(bounded(first, rows=products), "product_sk", "left_semi")
            .select("product_sk", "order_month", F.col(TARGET).alias("actual"),
                    F.col("predicted_quantity").alias("predicted")))
