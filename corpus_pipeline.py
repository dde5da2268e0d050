"""From raw documents to shards of a training corpus.

Each stage takes (spark, docs, root) and returns a DataFrame; ``root`` is the
folder with the labels and the benchmark.  Null and empty texts pass every
stage up to mixing, which has no use for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import decontamination, jaccard_join, mixing, quality, sharding
from touchline.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality vote rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    scored = quality.with_quality(docs, model, name="_quality")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return scored.where((F.col("_quality") >= quality.CUTOFF) | ~has_words).drop("_quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return jaccard_join.one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mixed_rows(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deal the documents to shards of equal size, with their place in the shard."""
    return sharding.shard_by_size(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", drop_near_copies),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_by_source),
    ("shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
