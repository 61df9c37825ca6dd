"""From raw documents to shards for training, in five steps.

Toxic documents go first, then near-duplicates and documents that leak the
benchmark. What is left is mixed to target weights and dealt into shards.
Every step's result is written before the next one reads it, so a run that
loses executors repeats one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import stages
from salesmart.llm.common import stored

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("source_mix", stages.mix_sources),
    ("sharding", stages.deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
