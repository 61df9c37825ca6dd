"""The operators as steps of a corpus pipeline: documents in, documents out.

Each step takes the session, the documents and the folder with the other
tables, and returns what goes on to the next step, with the columns of the
documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import decontamination, jaccard_join, mixing, sharding, toxicity
from salesmart.llm.common import packed, row_key, stored, unpacked
from salesmart.operators.joins import bounded


def _by_key(docs: DataFrame) -> DataFrame:
    """The texts with a key of the row as doc_id. Ids may be null or repeated; the key is never null, and only copies of a row share it."""
    return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), "text")


def _only(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Documents whose key is among the doc_id of ``keys``, or is not."""
    rows = packed(docs, row_key(F.col("doc_id"), F.col("text")).alias("doc_id"))
    return unpacked(rows.join(bounded(stored(keys.select("doc_id").distinct(), "stage-ids")), "doc_id", how), docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches the threshold."""
    field = toxicity.field_from_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _only(docs, toxicity.tag_toxicity(_by_key(docs), field).filter(F.col("score") >= toxicity.THRESHOLD), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of near-duplicates. Of a repeated row one stays."""
    groups = jaccard_join.near_duplicate_groups(_by_key(docs)).groupBy("doc_id").agg(
        F.min("component_id").alias("component"), F.count("*").alias("rows"))
    ids = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc_id"), F.col("doc_id").alias("id")).distinct()
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc_id", "rows")).alias("first")
    kept = stored(groups.join(ids, "doc_id").groupBy("component").agg(first).select("first.doc_id", "first.rows"), "stage-firsts")
    # Only repeated rows are shuffled.
    return _only(docs, kept.filter("rows = 1"), "left_semi").unionByName(
        _only(docs, kept.filter("rows > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return _only(docs, decontamination.find_benchmark_items(_by_key(docs), spark.read.parquet(f"{folder}/benchmark.parquet")), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources and languages until the mix has its weights; every document stays at least once."""
    rows = packed(docs, *[F.col(c) for c in ("doc_id", "text", "lang", "source")])
    mixed = mixing.mix_to_weights(rows, mixing.source_tree())
    return unpacked(mixed.select("doc", F.explode(F.sequence(F.lit(1), F.greatest("epochs", F.lit(1)))).alias("epoch")), docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their shard, and their place in it; columns of these names are replaced."""
    own = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = packed(docs, *[F.col(c) for c in ("doc_id", "text", "lang", "source")])
    return unpacked(sharding.kd_tree_shards(rows, shards=40), own, shard=F.col("shard"), slot=F.col("slot"))
