"""Customer segmentation: k-means on order count and spend per customer.

Features come from one two-level aggregation of the fact (per customer and
order date, then per customer), which combines map-side, so a customer with
a long tail of orders is no harder than any other. MLlib's k-means (k-means||
initialisation, run to a fixed point) finds the centres; a short refinement
then makes the partition exactly self-consistent: every customer is assigned
to its nearest centre, and every centre is the mean of its members. Only the
k centres travel to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["amountoforders", "totalpurchaseamount"]
K = 7
SEED = 405


def customer_features(lines: DataFrame) -> DataFrame:
    """Per customer id: distinct order dates (null counts as one) and total spend."""
    spend = F.col("product_quantity") * F.col("product_listprice")
    per_date = (lines.filter(F.col("customer_id").isNotNull())
                .groupBy("customer_id", "order_date")
                .agg(F.sum(spend).alias("spend")))
    return (per_date.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("amountoforders"),
                 F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(38,4)").alias("totalpurchaseamount")))


def min_max(df: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Min and max of each column (one aggregate row to the driver)."""
    row = df.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in columns],
                 *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in columns]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in columns}


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min) as a double; a constant column scales to 0."""
    x = F.col(col).cast("double")
    if lo is None or hi is None or hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0)).alias(col)
    return ((x - F.lit(lo)) / F.lit(hi - lo)).alias(col)


def min_max_scale(df: DataFrame, columns: list[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale ``columns`` to [0, 1] with bounds fitted on ``fit_on`` (default: ``df``)."""
    bounds = min_max(fit_on if fit_on is not None else df, columns)
    return df.select(*[scaled(c, *bounds[c]) if c in columns else F.col(c) for c in df.columns])


def _nearest(centres: list[tuple[float, ...]], features: list[str]) -> Column:
    """Index of the nearest centre (squared Euclidean distance; ties to the lower index)."""
    x = [F.col(c).cast("double") for c in features]
    dist = [sum(((xi - F.lit(ci)) * (xi - F.lit(ci)) for xi, ci in zip(x, c)), F.lit(0.0)) for c in centres]
    best, best_d = F.lit(0), dist[0]
    for i in range(1, len(dist)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


@dataclass
class Segmentation:
    assignments: DataFrame   # features + cluster
    centres: list[tuple[float, ...]]
    members: list[int]


def _means(points: DataFrame, features: list[str], k: int) -> tuple[list, list]:
    rows = (points.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in features]).collect())
    by = {r["cluster"]: r for r in rows}
    return ([tuple(by[i][c] for c in features) if i in by else None for i in range(k)],
            [by[i]["n"] if i in by else 0 for i in range(k)])


def segment(points: DataFrame, features: list[str] = FEATURES, k: int = K, seed: int = SEED,
            passes: int = 100) -> Segmentation:
    """k-means partition of ``points`` (one row per entity, double features).

    ``passes`` limits the first fit only. After it, centres are refined until
    they stay where they are, so that no entity is nearer to another centre.
    """
    points = points.select(*[c for c in points.columns if c not in features],
                           *[F.col(c).cast("double").alias(c) for c in features]).persist()
    distinct_points = points.select(*features).distinct().limit(k).count()
    k = max(1, min(k, distinct_points))
    vec = VectorAssembler(inputCols=features, outputCol="_v").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=passes, tol=1e-6, featuresCol="_v").fit(vec)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    while len(centres) < k:
        # Too few distinct starting centres: add the point farthest from its nearest centre.
        centres.append(_farthest(points.withColumn("cluster", _nearest(centres, features)), centres, features))
    members: list[int] = []
    while True:
        assigned = points.withColumn("cluster", _nearest(centres, features))
        means, members = _means(assigned, features, len(centres))
        empty = [i for i, m in enumerate(means) if m is None]
        if empty:
            # Re-seed an empty cluster with the point farthest from its centre.
            far = _farthest(assigned, centres, features)
            means = [m if m is not None else far for m in means]
        if _same(means, centres):
            centres = means
            break
        centres = means
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    relabel = {old: new for new, old in enumerate(order)}
    mapping = F.create_map(*[x for old, new in relabel.items() for x in (F.lit(old), F.lit(new))])
    assignments = (points.withColumn("cluster", _nearest(centres, features))
                   .withColumn("cluster", F.element_at(mapping, F.col("cluster")).cast("int")))
    points.unpersist()
    return Segmentation(assignments, [centres[i] for i in order], [members[i] for i in order])


def _farthest(assigned: DataFrame, centres: list[tuple[float, ...]], features: list[str]) -> tuple[float, ...]:
    """The point farthest from its own centre (a top-1, not a sort of all points)."""
    far = (assigned.withColumn("_d", _distance_to_own(centres, features))
           .orderBy(F.col("_d").desc(), *[F.col(c) for c in features]).select(*features).first())
    return tuple(float(v) for v in far)


def _same(a: list[tuple[float, ...]], b: list[tuple[float, ...]], rel: float = 1e-12) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for p, q in zip(a, b) for x, y in zip(p, q))


def _distance_to_own(centres, features) -> Column:
    x = [F.col(c) for c in features]
    own = F.col("cluster")
    d = F.lit(0.0)
    for j, xj in enumerate(x):
        cj = F.element_at(F.array(*[F.lit(c[j]) for c in centres]), own + 1)
        d = d + (xj - cj) * (xj - cj)
    return d


def segment_customers(features: DataFrame, k: int = K, seed: int = SEED) -> Segmentation:
    return segment(features, FEATURES, k, seed)


def segment_centres(assignments: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Centre (mean of members) and size of each cluster of an assignment table."""
    return (assignments.groupBy("cluster")
            .agg(*[F.avg(F.col(c).cast("double")).alias(f"center_{c}") for c in features],
                 F.count(F.lit(1)).alias("members")))

