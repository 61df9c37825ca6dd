"""Dense, stable surrogate keys for written tables.

A global ``row_number`` sorts everything in one task, and
``monotonically_increasing_id`` depends on how rows happen to be split
into partitions. Instead, rows are numbered from the files they were
written to: the key is the number of rows in all files that sort before
the row's file, plus the row's position inside its file. Written files
never change, so the numbering is the same on every rerun, under any
partitioning or executor loss, and it needs no shuffle of the rows
themselves: only the per-file row counts (one row per file) are
aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.joins import bounded


def number_written_rows(written: DataFrame, key: str, start: int | Column = 0) -> DataFrame:
    """Add ``key`` = start + 1 .. start + N to a DataFrame read straight from files.

    ``written`` must be a plain file scan (for example ``spark.read.parquet``),
    optionally with a projection, so that Spark exposes the file path and
    row position of each row.
    """
    columns = written.columns
    located = written.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    offsets = bounded(offsets, rows=len(written.inputFiles()))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (located.join(offsets, "_file")
            .select((start_col + F.col("_offset") + F.col("_row") + 1).cast("bigint").alias(key),
                    *columns))


def max_key(df: DataFrame, key: str) -> int:
    """Largest key already in a table, 0 when it is empty (one small aggregate)."""
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)
