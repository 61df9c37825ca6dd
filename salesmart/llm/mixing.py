"""A training mix with target weights along a tree of domains, languages and sources.

A token budget runs down the tree. Each node divides its share among its
children by weight. A child that has too little text, even when read several
times, leaves a shortage; its siblings take that over, and only what a whole
branch cannot supply goes back to the branches beside it. Each leaf then
reads its documents in seeded random order, epoch after epoch, until its
tokens are used up.

Documents are never sorted as a whole. Where a leaf's last epoch ends is
found from token sums over slices of the random order, so a leaf that holds
a third of the corpus costs no more than its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesmart.llm.common import packed, row_key, stored, unpacked, words_of

#: Unless a weight is given, a node weighs its tokens to this power: small sources gain, large ones lose.
SMOOTHING = 0.7
#: A leaf is read at most this many times.
MAX_EPOCHS = 4
#: Documents of a leaf that are summed together.
SLICE_DOCS = 1000


def _fill(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each parent's ``budget`` among its children by ``weight``, none above its ``capacity``.

    Sorted by capacity for each unit of weight, the children that run short
    come first. The rest share what is left by weight.
    """
    family = Window.partitionBy(*parents)
    line = family.orderBy(F.col("capacity") / F.col("weight"), *[c for c in nodes.columns if c.startswith("level")])
    before = F.sum("capacity").over(line.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("weight").over(line.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    short = F.col("capacity") * after <= F.col("weight") * (F.col("budget") - F.coalesce(before, F.lit(0.0)))
    nodes = nodes.withColumn("short", short)
    spent = F.coalesce(F.sum(F.when(F.col("short"), F.col("capacity"))).over(family), F.lit(0.0))
    open_ = F.sum(F.when(~F.col("short"), F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("short"), F.col("capacity")).otherwise(
        F.col("weight") * F.greatest(F.lit(0.0), F.col("budget") - spent) / open_)).drop("short")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float | None, weights: dict[tuple[str, ...], float],
                 max_epochs: float) -> DataFrame:
    """``leaves`` (levels, tokens, docs) with ``budget``, the tokens that each leaf gives to the mix.

    Without ``budget``, it is the smallest in which every leaf is read once
    at least, should weights alone decide.
    """
    weights_of = leaves.sparkSession.createDataFrame(
        [(list(path), float(w)) for path, w in weights.items()], "path array<string>, given double")

    def children_at(path: list[str]) -> DataFrame:
        """The nodes at the end of ``path``. One with weight 0 is left out of the mix: it can take nothing."""
        sums = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"))
        return sums.join(F.broadcast(weights_of), F.array(*path) == F.col("path"), "left").select(
            *path, "tokens", F.when(F.col("given") <= 0, 0.0).otherwise(F.col("tokens") * float(max_epochs)).alias("capacity"),
            F.coalesce("given", F.pow(F.greatest("tokens", F.lit(1)), F.lit(SMOOTHING))).alias("weight"))

    nodes = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        family = Window.partitionBy(*path[:-1])
        children = children_at(path).withColumn("share", F.try_divide("weight", F.sum("weight").over(family)))
        if nodes is not None:
            parents = nodes.select(*path[:-1], F.col("share").alias("above"))
            children = children.join(parents, path[:-1]).withColumn("share", F.col("share") * F.col("above")).drop("above")
        nodes = children
    if budget is None:
        budget = nodes.filter("share > 0").agg(F.max(F.col("tokens") / F.col("share"))).first()[0] or 0.0
    shares = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        # A node without weight has no capacity either, so it is served first, with nothing.
        children = children_at(path).drop("tokens").withColumn("weight", F.greatest("weight", F.lit(1e-9)))
        children = children.withColumn("budget", F.lit(float(budget))) if shares is None else children.join(shares, path[:-1])
        shares = _fill(children, path[:-1]).select(*path, "budget")
    return leaves.join(shares, levels)


def mix_to_weights(docs: DataFrame, levels: dict[str, Column], budget: float | None = None,
                   weights: dict[tuple[str, ...], float] | None = None, max_epochs: float = MAX_EPOCHS,
                   seed: int = 0) -> DataFrame:
    """``docs`` with ``n_tokens`` (words) and ``epochs``, how often the mix reads each document.

    ``levels`` names the tree's levels from the root down, each with the
    expression that gives a document's value. ``weights`` maps paths from the
    root, such as ``("web", "de")``, to weights among siblings; 0 leaves a node out.

    Null values on a level form a node of their own, ``(none)``. A text
    without words costs nothing and is read in each full epoch. Repeated rows
    are read equally often. An empty table gives an empty result.
    """
    names = [f"level{i}" for i in range(len(levels))]
    values = [F.coalesce(value.cast("string"), F.lit("(none)")).alias(n) for n, value in zip(names, levels.values())]
    key = row_key(F.col("doc_id"), F.col("text")).alias("row")
    tokens = F.size(words_of(F.col("text"))).cast("long").alias("n_tokens")
    slim = stored(docs.select(*values, key, tokens), "mix-rows")
    leaves = stored(slim.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")), "mix-leaves")
    plan = leaf_budgets(leaves, names, budget, weights or {}, max_epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1)
    plan = stored(plan.select(*names, "docs", full.alias("full"), F.greatest(F.lit(0), F.floor(
        F.col("budget") - F.col("tokens") * full + 1e-6)).alias("rest")), "mix-plan")

    # The random order of a leaf's last epoch: a number from 0 up to 2^62 for each row.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "full", "row"), 2)
    slice_ = F.expr("draw div (%d div (1 + docs div %d) + 1)" % (1 << 62, SLICE_DOCS))
    drawn = slim.join(plan, names).withColumn("draw", draw).withColumn("slice", slice_)
    slices = drawn.groupBy(*names, "slice").agg(F.sum("n_tokens").alias("tokens"), F.first("rest").alias("rest"))
    slices = slices.withColumn("upto", F.sum("tokens").over(Window.partitionBy(*names).orderBy("slice")))
    edge = slices.filter("upto > rest and upto - tokens <= rest").groupBy(*names).agg(
        F.min(F.struct("slice", (F.col("upto") - F.col("tokens")).alias("before"))).alias("edge")).select(*names, "edge.*")
    last = drawn.join(F.broadcast(edge), [*names, "slice"]).withColumn(
        "upto", F.col("before") + F.sum("n_tokens").over(Window.partitionBy(*names).orderBy("draw")))
    # The first draw that no longer fits; all before it are in.
    stop = last.filter("upto > rest").groupBy(*names).agg(F.min("draw").alias("stop"))
    plan = stored(plan.join(stop, names, "left").select(*names, "full", "stop"), "mix-plan")

    rows = packed(docs, *values, key, tokens).join(plan, names)
    in_last = F.col("stop").isNotNull() & (draw < F.col("stop"))
    return unpacked(rows, docs.columns, n_tokens=F.col("n_tokens"), epochs=(F.col("full") + in_last.cast("int")).cast("int"))


#: Sources are grouped into this many domains where the documents name none.
DOMAINS = 4


def source_tree() -> dict[str, Column]:
    """Domain, language and source of a document. The domain is a group of sources, by name."""
    return {"domain": F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(DOMAINS)), "lang": F.col("lang"), "source": F.col("source")}


def weighted_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read in a mix as large as the corpus: 0 times, once or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "source", "text")
    total = docs.agg(F.sum(F.size(words_of(F.col("text"))))).first()[0] or 0
    return mix_to_weights(docs, source_tree(), budget=total).select("doc_id", "lang", "source", "n_tokens", "epochs")
