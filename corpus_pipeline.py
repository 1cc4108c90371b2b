"""From raw documents to training shards: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the documents that the one before it kept. ``run`` writes every stage's
result under the session's shared folder and continues from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rallypoint.llm import decontamination, mixing, near_duplicates, quality, queries
from rallypoint.llm.stored import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id."""
    return near_duplicates.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with the token weights of the training mix."""
    return mixing.mix_corpus(docs, queries.MIX, queries.MIX_TOKENS)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and slot of each document."""
    return queries.shards_of(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_targets),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the last one's result."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
