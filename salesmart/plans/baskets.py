"""Market-basket analysis: product-name baskets, frequent itemsets and rules.

A basket is the set of product names on one order id (companies pooled).
Frequent itemsets come from MLlib's parallel FP-growth; rules are derived
from the itemsets for every split of a set into antecedent and consequent
(not only single-item consequents), enumerated by bitmask with array
functions, with the support of each side looked up by a join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.operators.ranking import rank_in_order, top_k_per_group

MIN_SUPPORT = 0.02
MIN_LIFT = 1.0
#: Baskets that FP-growth keeps in memory together; as objects, each takes some hundred bytes.
BASKETS_PER_TASK = 400_000


def order_baskets(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Sorted distinct product names per order id, over lines with a known product."""
    names = product.select("product_sk", "product_name")
    return (lines.filter(F.col("product_sk").isNotNull()).select("order_id", "product_sk")
            .join(bounded(names), "product_sk", "inner")
            .groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_name")).alias("items")))


def basket_presence(baskets: DataFrame) -> DataFrame:
    """The one-hot basket matrix in long form: one row per (order, name present)."""
    return baskets.select("order_id", F.explode("items").alias("product_name"),
                          F.lit(True).alias("present"))


def min_count(baskets: int, min_support: float) -> int:
    """Smallest basket count that reaches ``min_support`` of ``baskets``, in exact arithmetic."""
    need = Fraction(str(min_support)) * baskets
    return max(1, -(-need.numerator // need.denominator))


def _frequent_parts(baskets: DataFrame, need: int) -> DataFrame:
    """What is left of each basket without the names that are in fewer than ``need`` baskets; empty ones are dropped.

    FP-growth keeps its baskets in memory as objects, and no set with a rarer
    name can be frequent. The names that are left are few: at most the average
    number of names in a basket, divided by the minimum support.
    """
    names = baskets.select(F.explode("items").alias("name")).groupBy("name").count().filter(F.col("count") >= need)
    frequent = F.broadcast(names.agg(F.collect_list("name").alias("frequent")))
    return (baskets.crossJoin(frequent).select(F.array_intersect("items", "frequent").alias("items"))
            .filter(F.size("items") > 0))


def frequent_itemsets(baskets: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every item set in at least ``min_support`` of the baskets, with its count and support."""
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, baskets bigint, support double")
    need = min_count(n, min_support)
    kept = _frequent_parts(baskets, need)
    some = kept.count()
    if some == 0:
        return baskets.sparkSession.createDataFrame([], "items array<string>, baskets bigint, support double")
    model = FPGrowth(itemsCol="items", minSupport=(need - 0.5) / some, minConfidence=1.0).fit(
        kept.repartition(-(-some // BASKETS_PER_TASK)))
    return (model.freqItemsets
            .filter(F.col("freq") >= need)
            .select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint").alias("baskets"),
                    (F.col("freq") / F.lit(n)).cast("double").alias("support")))


def association_rules(itemsets: DataFrame, baskets_total: int, min_lift: float = MIN_LIFT) -> DataFrame:
    """Every rule A -> C from each frequent set S = A + C, with the usual metrics.

    Subsets are bitmasks 1 .. 2^|S|-2 over the sorted set; each side's count
    is looked up in the itemsets themselves (every subset of a frequent set
    is frequent). The lift test is exact on counts: n(S) N >= n(A) n(C).
    """
    n = F.lit(baskets_total).cast("bigint")
    sets = itemsets.filter(F.size("items") >= 2).select("items", F.col("baskets").alias("n_s"))
    masks = sets.select("items", "n_s",
                        F.explode(F.expr("sequence(1L, shiftleft(1L, size(items)) - 2)")).alias("mask"))
    split = masks.select(
        "n_s",
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 1)").alias("antecedents"),
        F.expr("filter(items, (x, i) -> (shiftright(mask, i) & 1) = 0)").alias("consequents"))
    lookup = bounded(itemsets.select("items", "baskets"))
    lookup_a = lookup.select(F.col("items").alias("antecedents"), F.col("baskets").alias("n_a"))
    lookup_c = lookup.select(F.col("items").alias("consequents"), F.col("baskets").alias("n_c"))
    rules = split.join(lookup_a, "antecedents").join(lookup_c, "consequents")
    # Products of two counts outgrow a bigint from some billions of baskets on.
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("n_s", "n_a", "n_c")}
    together, apart = wide["n_s"] * n.cast("decimal(18,0)"), wide["n_a"] * wide["n_c"]
    if min_lift == 1.0:
        keep = together >= apart
    else:
        keep = together.cast("double") >= F.lit(min_lift) * apart.cast("double")
    s = F.col("n_s") / n
    sa = F.col("n_a") / n
    sc = F.col("n_c") / n
    conf = F.col("n_s") / F.col("n_a")
    lev = s - sa * sc
    divisor = F.greatest(s * (1 - sa), sa * (sc - s))
    out = (rules.filter(keep).select(
        "antecedents", "consequents",
        sa.cast("double").alias("antecedent_support"), sc.cast("double").alias("consequent_support"),
        s.cast("double").alias("support"), conf.cast("double").alias("confidence"),
        (conf / sc).cast("double").alias("lift"), lev.cast("double").alias("leverage"),
        F.when(conf >= 1, F.lit(float("inf"))).otherwise((1 - sc) / (1 - conf)).cast("double").alias("conviction"),
        F.when(divisor == 0, F.lit(0.0)).otherwise(lev / divisor).cast("double").alias("zhangs_metric")))
    order = [F.col("confidence").desc(), F.col("lift").desc(),
             F.array_join("antecedents", "\u0001").asc(), F.array_join("consequents", "\u0001").asc()]
    return rank_in_order(out, order)


TOGETHER = 5


def product_baskets(lines: DataFrame) -> DataFrame:
    """Sorted distinct product ids (``ids``) of each order that has any, with its source."""
    items = lines.filter("product_productid IS NOT NULL").select("source", "order_id", F.col("product_productid").alias("id"))
    return items.groupBy("source", "order_id").agg(F.sort_array(F.collect_set("id")).alias("ids"))


def bought_together(baskets: DataFrame, product: DataFrame, best: int = TOGETHER) -> DataFrame:
    """For each product, the ``best`` products most often in the same order, with confidence and lift.

    ``baskets`` (see :func:`product_baskets`) is read several times, so it is best a stored table.
    Counts are sparse: only pairs that occur are there, each counted once for
    both directions and added up map-side, so a product in a tenth of all
    orders is no hot key. No support limit applies. Pairs that occur less often
    together than chance allows (lift below 1) are left out, and that test and
    the order of the results use whole numbers.
    """
    singles = baskets.select("source", F.explode("ids").alias("id")).groupBy("source", "id").count()
    total = baskets.groupBy("source").agg(F.count(F.lit(1)).alias("baskets"))
    after = F.explode(F.expr("slice(ids, at + 2, size(ids))"))
    pairs = (baskets.filter(F.size("ids") > 1).select("source", "ids", F.posexplode("ids").alias("at", "a"))
             .select("source", "a", after.alias("b")).groupBy("source", "a", "b").agg(F.count(F.lit(1)).alias("both")))
    both_ways = pairs.unionByName(pairs.select("source", F.col("b").alias("a"), F.col("a").alias("b"), "both"))
    products = singles.count()
    with_a = bounded(singles.select("source", F.col("id").alias("a"), F.col("count").alias("n_a")), rows=products)
    with_b = bounded(singles.select("source", F.col("id").alias("b"), F.col("count").alias("n_b")), rows=products)
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("both", "baskets", "n_a", "n_b")}
    counted = (both_ways.join(with_a, ["source", "a"]).join(with_b, ["source", "b"]).join(F.broadcast(total), "source")
               .filter(whole["both"] * whole["baskets"] >= whole["n_a"] * whole["n_b"]))
    # For one product, a pair has more confidence the more often it occurs, and more lift the rarer the other product is.
    ranked = top_k_per_group(counted, ["source", "a"], [F.desc("both"), F.asc("n_b"), F.asc("b")], best, rank="position")
    confidence = F.col("both") / F.col("n_a")
    names = bounded(product.select(F.col("product_source").alias("source"), F.col("product_productid").alias("id"), "product_name"))
    return (ranked.join(names.withColumnRenamed("id", "a"), ["source", "a"], "left")
            .join(names.select("source", F.col("id").alias("b"), F.col("product_name").alias("other_name")), ["source", "b"], "left")
            .select("source", F.col("a").alias("productid"), "position", "product_name", F.col("b").alias("other_productid"), "other_name", "both",
                    confidence.alias("confidence"), (confidence / (F.col("n_b") / F.col("baskets"))).alias("lift")))
