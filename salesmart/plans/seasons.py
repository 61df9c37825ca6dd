"""Season-to-category classifier: which product category sells in which season.

Fact lines are matched to products on the product id alone (ids shared by
companies match each company's product, as the original analysis did). Each
line becomes (season of the order month, category code, quantity as weight).
A seeded split keeps about 15% of rows for testing, and a depth-two Gini
tree on the season number is fitted with quantity weights.

The tree needs only the total weight per (season, category code): at most
4 x 12 numbers, computed by one aggregation over the training rows. The
split search over the three possible season thresholds then runs exactly
(rational arithmetic) on that small table.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.dates import month_to_season
from salesmart.functions.labels import category_code, category_name, clean_category
from salesmart.operators.copies import expand_with_copy_index
from salesmart.operators.joins import bounded
from salesmart.operators.sampling import hash_fraction

SPLIT_SEED = 404
TEST_FRACTION = 0.15
THRESHOLDS = (1.5, 2.5, 3.5)
MAX_DEPTH = 2


def season_category_lines(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Fact lines x products with the same product id, whatever the company."""
    products = product.select("product_productid", "product_source", "product_category")
    return (lines.select("order_id", "source", "order_date", "product_quantity", "product_productid")
            .join(bounded(products), "product_productid", "inner")
            .select("order_id", "source", "order_date", "product_quantity", "product_source",
                    "product_category"))


def category_cardinality(class_lines: DataFrame) -> DataFrame:
    """Distinct non-null categories before and after the label rewrite."""
    cats = class_lines.filter(F.col("product_category").isNotNull()).select("product_category").distinct()
    return cats.agg(F.count(F.lit(1)).alias("raw_categories"),
                    F.count_distinct(clean_category("product_category")).alias("clean_categories"))


def _coded(class_lines: DataFrame) -> DataFrame:
    return (class_lines.filter(F.col("product_category").isNotNull())
            .withColumn("category_code", category_code(clean_category("product_category"))))


def classified_lines(class_lines: DataFrame) -> DataFrame:
    """Each line with a category text, once: its features, or why the classifier refuses it.

    ``reason`` is null for the lines the classifier uses, else
    ``unknown_category`` or ``missing_quantity``. Written once, this table
    gives both the features and the rejects from a single pass over the fact.
    """
    reason = (F.when(F.col("category_code").isNull(), F.lit("unknown_category"))
              .when(F.col("product_quantity").isNull(), F.lit("missing_quantity")))
    return _coded(class_lines).select(
        "order_id", "source", "product_source", "product_category",
        month_to_season(F.month("order_date")).cast("int").alias("season"),
        "category_code", F.col("product_quantity").cast("bigint").alias("weight"), reason.alias("reason"))


def features_of(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNull())
            .select("order_id", "source", "product_source", "season", "category_code", "weight"))


def rejects_of(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNotNull())
            .select("order_id", "source", "product_source", "product_category", "reason"))


def season_category_features(class_lines: DataFrame) -> DataFrame:
    """Season, category code and weight per line; unknown labels and null weights are left out."""
    return features_of(classified_lines(class_lines))


def refused_classifier_lines(class_lines: DataFrame) -> DataFrame:
    """Lines the classifier refuses, with the category text and the reason."""
    return rejects_of(classified_lines(class_lines))


def season_category_split(features: DataFrame, seed: int = SPLIT_SEED,
                          test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Flag about ``test_fraction`` of rows as test; copies are flagged one by one."""
    cols = features.columns
    copies = expand_with_copy_index(features, "_copy")
    flag = hash_fraction(seed, [F.col(c) for c in cols] + [F.col("_copy")]) < F.lit(test_fraction)
    return copies.select(*cols, flag.alias("is_test"))


@dataclass
class Node:
    threshold: float | None = None
    left: "Node | None" = None
    right: "Node | None" = None
    prediction: int | None = None


def _gini_mass(weights: dict[int, Fraction]) -> Fraction:
    """Total weight x Gini impurity of a node: W - sum(w_k^2) / W."""
    total = sum(weights.values(), Fraction(0))
    if total == 0:
        return Fraction(0)
    return total - sum((w * w for w in weights.values()), Fraction(0)) / total


def _merge(table: dict[int, dict[int, Fraction]], seasons: list[int]) -> dict[int, Fraction]:
    out: dict[int, Fraction] = {}
    for s in seasons:
        for code, w in table.get(s, {}).items():
            out[code] = out.get(code, Fraction(0)) + w
    return out


def _leaf(weights: dict[int, Fraction]) -> int:
    return min(weights, key=lambda code: (-weights[code], code))


def _grow(table: dict[int, dict[int, Fraction]], seasons: list[int], depth: int) -> Node:
    here = _merge(table, seasons)
    node = Node(prediction=_leaf(here))
    if depth >= MAX_DEPTH:
        return node
    parent = _gini_mass(here)
    best: tuple[Fraction, float] | None = None
    for t in THRESHOLDS:
        left = [s for s in seasons if s <= t]
        right = [s for s in seasons if s > t]
        if not left or not right:
            continue
        gain = parent - _gini_mass(_merge(table, left)) - _gini_mass(_merge(table, right))
        if gain > 0 and (best is None or gain > best[0]):
            best = (gain, t)
    if best is None:
        return node
    t = best[1]
    node.threshold = t
    node.left = _grow(table, [s for s in seasons if s <= t], depth + 1)
    node.right = _grow(table, [s for s in seasons if s > t], depth + 1)
    return node


def fit_season_tree(split: DataFrame) -> Node:
    """Fit the depth-two weighted Gini tree on the training rows."""
    rows = (split.filter(~F.col("is_test"))
            .groupBy("season", "category_code").agg(F.sum("weight").alias("w")).collect())
    table: dict[int, dict[int, Fraction]] = {}
    for r in rows:
        table.setdefault(int(r["season"]), {})[int(r["category_code"])] = Fraction(int(r["w"] or 0))
    if not table:
        raise ValueError("no training rows")
    return _grow(table, sorted(table), 0)


def predict(node: Node, season: Column) -> Column:
    """The tree as a column expression, so scoring stays inside Spark."""
    if node.threshold is None:
        return F.lit(node.prediction)
    return F.when(season <= F.lit(node.threshold), predict(node.left, season)).otherwise(
        predict(node.right, season))


def tree_rules(spark: SparkSession, tree: Node, split: DataFrame) -> DataFrame:
    """One row per season present in training: its leaf's code and category name."""
    seasons = split.filter(~F.col("is_test")).select("season").distinct()
    return seasons.select("season", predict(tree, F.col("season")).cast("int").alias("predicted_code")) \
        .select("season", "predicted_code", category_name("predicted_code").alias("predicted_category"))


def category_predictions(tree: Node, split: DataFrame) -> DataFrame:
    """Actual beside predicted category code for every test row."""
    return (split.filter(F.col("is_test"))
            .select("order_id", "season", F.col("category_code").alias("actual_code"),
                    predict(tree, F.col("season")).cast("int").alias("predicted_code")))


def confusion_matrix(spark: SparkSession, predictions: DataFrame) -> DataFrame:
    """Unweighted actual x predicted counts over the observed labels, zeros included."""
    counts = predictions.groupBy("actual_code", "predicted_code").agg(F.count(F.lit(1)).alias("rows"))
    labels = sorted({int(r[0]) for r in counts.select("actual_code").union(
        counts.select("predicted_code")).distinct().collect() if r[0] is not None})
    grid = spark.createDataFrame([(a, p) for a in labels for p in labels],
                                 "actual_code int, predicted_code int")
    return (grid.join(counts, ["actual_code", "predicted_code"], "left")
            .select("actual_code", category_name("actual_code").alias("actual_name"),
                    "predicted_code", category_name("predicted_code").alias("predicted_name"),
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


