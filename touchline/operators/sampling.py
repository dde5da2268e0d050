"""Seeded, stratified train/test splits and cross-validation folds.

Rows are ranked inside their class by a seeded hash of their key, so the
assignment depends only on the seed and the keys, never on partitioning.
Ranks come from range-partitioned running counts (``scan.group_ranks``): a
class holding most rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.common import checked_broadcast
from touchline.operators.scan import group_ranks

DEFAULT_SEED = 42


def _ranked(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    shuffled = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key).cast("string")))
    return group_ranks(shuffled, [label], [F.col("_h"), F.col(key)], "_rank")


def stratified_split(df: DataFrame, key: str, label: str, test_fraction_denominator: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` ('train' / 'test') keeping every class's share in both parts.

    With denominator d the test part holds ceil(n / d) rows in total, and
    each class c holds floor(n_c / d) or one more: the extra rows go to the
    classes with the largest remainders (ties by label).
    """
    d = test_fraction_denominator
    ranked = _ranked(df, key, label, seed)
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class: the quota table is tiny, so a global window is fine.
    total = F.sum("n").over(Window.partitionBy())
    base = F.floor(F.col("n") / d)
    rem = F.col("n") % d
    quota = counts.select(
        label, "n", base.alias("base"), rem.alias("rem"),
        (F.ceil(total / d) - F.sum(base).over(Window.partitionBy())).alias("extra"))
    order = Window.orderBy(F.col("rem").desc(), F.col(label))
    quota = quota.select(
        label,
        (F.col("base") + F.when((F.row_number().over(order) <= F.col("extra"))
                                & (F.col("rem") > 0), 1).otherwise(0)).alias("test_n"))
    joined = ranked.join(checked_broadcast(quota, 10_000), label, "inner")
    split = F.when(F.col("_rank") < F.col("test_n"), F.lit("test")).otherwise(F.lit("train"))
    return joined.select(*df.columns, split.alias("split"))


def stratified_folds(df: DataFrame, key: str, label: str, folds: int = 5,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``fold`` (1..folds): every fold holds floor or ceil of n_c / folds of each class."""
    ranked = _ranked(df, key, label, seed)
    return ranked.select(*df.columns, ((F.col("_rank") % folds) + 1).cast("bigint").alias("fold"))
