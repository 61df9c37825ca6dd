"""Top-k selections.

Keeping one row per key is done with ``min``/``max`` over a struct (a
map-side combined aggregate) rather than a window, so a key holding a large
share of the rows never has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded
from salesmart.session import checkpoint_root


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with ``rank`` 1..k.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge of k rows per partition, so no full sort happens.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.select(F.row_number().over(w).cast("int").alias(rank), *df.columns)


def top_k_per_group(df: DataFrame, groups: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with ``rank`` 1..k inside the group.

    The rank filter lets Spark cut each group to k rows before the window
    sort (window group limit), so big groups never sort fully.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w).cast("int"))
            .filter(F.col(rank) <= k)
            .select(*groups, rank, *[c for c in df.columns if c not in groups]))


def rank_in_order(df: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """All rows of ``df`` with ``rank`` 1..N under ``order``, without a one-task window.

    ``order`` must be total (no ties), so the ranks do not depend on how rows
    are split. The range-partitioned sort is checkpointed to the shared
    checkpoint folder: each partition then holds a fixed, contiguous run of
    the order. A row's rank is the number of rows in the partitions before
    its own (one small row per partition, broadcast) plus its position in
    its partition.
    """
    checkpoint_root(df.sparkSession)
    columns = df.columns
    fixed = df.orderBy(*order).checkpoint(eager=True)
    tagged = fixed.select("*", F.monotonically_increasing_id().alias("_id"))
    # The id is the partition index in the upper bits and the position below.
    part = F.shiftright(F.col("_id"), 33)
    per_part = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    offsets = bounded(offsets, rows=fixed.rdd.getNumPartitions())
    return (tagged.join(offsets, part == F.col("_part"))
            .select((F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int").alias(rank),
                    *columns))
