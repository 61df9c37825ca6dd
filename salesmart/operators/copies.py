"""Per-copy operations on multisets without grouping hot copies into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_CHUNK = 100_000
#: Rows that a task counts on average. Shuffled rows may be packed so densely that their bytes say little about the memory they take.
COUNTED_ROWS = 500_000


def expand_with_copy_index(rows: DataFrame, index: str = "_copy", chunk: int = COPY_CHUNK) -> DataFrame:
    """Each row once per occurrence, with ``index`` = 0..n-1 among identical rows.

    Identical rows are interchangeable, so numbering the copies of each
    distinct row gives every copy a stable identity that does not depend on
    partitioning. Rows are first dealt out by value and by the task that read
    them, into tasks small enough to count them in memory, and the counts are
    then added up in as many tasks, so copies from many tasks never meet as rows; a
    distinct row with more than ``chunk`` copies is cut into chunks that are
    spread over tasks before they are expanded, so a row repeated a billion
    times does not land in one task.
    """
    cols = rows.columns
    tasks = max(1, -(-rows.count() // COUNTED_ROWS))
    dealt = rows.withColumn("_task", F.spark_partition_id()).repartition(tasks, *cols, "_task")
    counted = (dealt.groupBy(*cols, "_task").agg(F.count(F.lit(1)).alias("_n"))
               .repartition(tasks, *cols).groupBy(*cols).agg(F.sum("_n").alias("_n")))
    small = counted.filter(F.col("_n") <= chunk).select(
        *cols, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias(index))
    chunks = (counted.filter(F.col("_n") > chunk)
              .select(*cols, "_n", F.explode(F.sequence(
                  F.lit(0).cast("bigint"), F.floor((F.col("_n") - 1) / F.lit(chunk)).cast("bigint")))
                  .alias("_c"))
              .repartition(*[F.col(c) for c in cols], F.col("_c")))
    big = chunks.select(*cols, F.explode(F.sequence(
        F.col("_c") * chunk, F.least(F.col("_n"), (F.col("_c") + 1) * chunk) - 1)).alias(index))
    return small.unionByName(big)
