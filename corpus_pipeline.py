"""Prepare ``documents`` for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, root) and returns a DataFrame, which is written
as Parquet in the shared work folder and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starweave.llm import jaccard, leaks, mixing, quality, sharding
from starweave.session import fresh_work_path


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the learned quality rules accept."""
    return quality.keep_accepted(docs, spark.read.parquet(f"{root}/labels.parquet"))


def keep_distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    return jaccard.keep_representatives(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return leaks.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated or left out so that the domains' shares of all words meet their targets."""
    return mixing.mix_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents in random order, with their shard and their place in it."""
    return sharding.shuffle_shards(docs)


STAGES = [
    ("quality_rules", keep_good),
    ("similar_documents", keep_distinct),
    ("benchmark_leaks", remove_benchmarks),
    ("domain_mixing", mix_domains),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the sharded training documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_work_path(spark, name)
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
