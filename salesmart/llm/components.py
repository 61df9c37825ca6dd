"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours and its
    own, and then the label which that label's node has; distances halve, so
    chains of n links end after about log(n) rounds. Labels are combined
    before they are shuffled: a node with very many links is no burden.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = stored(both, "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        better = labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("was"))
        far = labels.select(F.col("node").alias("component"), F.col("component").alias("far"))
        better = stored(better.join(far, "component", "left").select(
            "node", F.least("component", "far").alias("component"), "was"), "labels")
        if better.filter("component != was").isEmpty():
            return better.select("node", "component")
        labels = better.select("node", "component")
