"""Joins with a size check before any broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast. A product
# or date dimension row is well under 1 KiB, so this keeps a broadcast side
# within a few hundred MiB even at the bound.
BROADCAST_MAX_ROWS = 2_000_000
#: Rows of the larger table that a task sorts and joins. Shuffled rows may be packed so densely that their bytes say little about the memory they take.
JOINED_ROWS = 500_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is taken (one small job) unless ``rows`` is given. Beyond the
    bound the side is left to the planner, which shuffles both sides and,
    with adaptive execution, still broadcasts if runtime statistics allow.
    """
    if rows is None:
        rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def dealt_by_key(heads: DataFrame, lines: DataFrame, key_of_head: str, key_of_line: str) -> tuple[DataFrame, DataFrame]:
    """Two large tables dealt out by the keys on which they will be joined, into tasks small enough to sort in memory.

    The number of tasks follows the rows of ``lines``, of which there are
    usually more. Tables that give each core no more than a task's rows stay as
    they are, and Spark chooses how to join them.
    """
    rows = lines.count()
    if rows <= JOINED_ROWS * lines.sparkSession.sparkContext.defaultParallelism:
        return heads, lines
    tasks = -(-rows // JOINED_ROWS)
    return heads.repartition(tasks, key_of_head), lines.repartition(tasks, key_of_line)


def join_on(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]], how: str = "inner",
            null_safe: bool = False) -> DataFrame:
    """Join on differently named key pairs, optionally matching null to null."""
    conds: list[Column] = []
    for lcol, rcol in pairs:
        lc, rc = left[lcol], right[rcol]
        conds.append(lc.eqNullSafe(rc) if null_safe else lc == rc)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond & c
    return left.join(right, cond, how)
