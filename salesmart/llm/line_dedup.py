"""Removal of lines that many sites share: menus, licence notes, legal text.

A line that stands on many different sites is page furniture, however good
the pages are. The number of sites of each line is estimated from
HyperLogLog sketches, which merge by aggregation and stay small for a line
that half the web carries. Lines near the threshold are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import packed, row_key, stored, unpacked

#: Sites that must share a line before it is removed.
MIN_SITES = 5
#: Estimates within this share of the threshold are checked by an exact count.
NEAR = 0.2


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its document row, site, position and key; case and outer spaces don't matter."""
    line = F.lower(F.trim("line"))
    return (docs.select(row_key(F.col("doc_id"), F.col("text")).alias("row"), F.xxhash64("source").alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("at", "line"))
            .filter(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
            .select("row", "site", "at", F.struct(F.xxhash64(line).alias("a"), F.crc32(line).alias("b")).alias("key")))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Keys of the lines that stand on at least ``min_sites`` sites."""
    # A line on several sites occurs that often at least; most lines occur once and go here.
    often = (lines.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("site").alias("low"), F.max("site").alias("high"))
             .filter((F.col("n") >= min_sites) & ((F.col("low") != F.col("high")) | (F.lit(min_sites) < 2))).select("key"))
    pairs = lines.join(often, "key", "left_semi").groupBy("key", "site").agg(F.count(F.lit(1)).alias("n"))
    pairs = stored(pairs.select("key", "site"), "line-sites")
    spread = pairs.groupBy("key").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site")).alias("sites"))
    spread = stored(spread.filter(F.col("sites") >= min_sites * (1 - NEAR)), "line-spread")
    near = spread.filter(F.col("sites") <= min_sites * (1 + NEAR))
    exact = (pairs.join(near, "key", "left_semi").groupBy("key").agg(F.count(F.lit(1)).alias("sites"))
             .filter(F.col("sites") >= min_sites))
    return spread.filter(F.col("sites") > min_sites * (1 + NEAR)).select("key").unionByName(exact.select("key"))


def remove_shared_lines(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with the lines that many sites share cut out of ``text``, and ``n_removed_lines``.

    Null sources count as one site. Null and empty texts stay as they are;
    a text of shared lines alone becomes empty. Repeated rows are cleaned
    alike. An empty table gives an empty result.
    """
    lines = _lines(docs)
    shared = shared_lines(lines, min_sites)
    cut = lines.join(shared, "key", "left_semi").groupBy("row").agg(F.collect_set("at").alias("cut"))
    rows = packed(docs, row_key(F.col("doc_id"), F.col("text")).alias("row")).join(cut, "row", "left")
    rest = F.array_join(F.filter(F.transform(F.split("doc.text", "\n"), lambda line, i: F.when(
        ~F.array_contains("cut", i), line)), lambda line: line.isNotNull()), "\n")
    return unpacked(rows, docs.columns, text=F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(rest),
                    n_removed_lines=F.coalesce(F.size("cut"), F.lit(0)).cast("int"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "text")
    return remove_shared_lines(docs).select("doc_id", "n_removed_lines", "text")
