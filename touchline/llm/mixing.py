"""Mixing text sources to target weights by a low-discrepancy schedule.

Slot n of the mix goes to the source on which the n-th golden-ratio point
falls, with the sources laid side by side in proportion to their targets, so
every stretch of the mix holds the sources in almost exact shares.  The words
of each source, its texts shuffled, are cut into blocks of equal length; the
r-th slot of a source takes its r-th block, starting over when all are used.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import free_name, stored
from touchline.operators.scan import running_totals

#: Source weights in the order of their names, repeated as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix relative to those of the input, and the most of one source.
SHARE = 1.5
MOST_REPEATS = 2
#: Blocks that an average text is cut into.
BLOCKS_PER_TEXT = 8
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)

N_WORDS = r"[^\x20\x09-\x0D]+"


def targets(sizes: list[int], weights=WEIGHTS, share: float = SHARE, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source.

    ``share`` times all words are dealt by weight; a source stops at ``most``
    times its size, and what is left over is dealt among the others.
    """
    out = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), [k for k, size in enumerate(sizes) if size]
    while open_:
        unit = left / sum(weights[k % len(weights)] for k in open_)
        full = [k for k in open_ if unit * weights[k % len(weights)] > most * sizes[k]]
        for k in full or open_:
            out[k] = float(most * sizes[k]) if full else unit * weights[k % len(weights)]
            left -= out[k]
        open_ = [k for k in open_ if k not in full] if full else []
    return out


def mix_schedule(rows: DataFrame, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The schedule, and the sources with their targets.

    ``rows`` has ``row`` (a key of the text), ``source`` and ``size`` in words.
    The schedule has one row for each slot and text it takes words from:
    ``slot``, ``row``, ``first`` (word within the text) and ``words``.
    """
    spark = rows.sparkSession
    # One row for each source: the list of sources is configuration-sized.
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("texts"))
                     .collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes)
    table = spark.createDataFrame(
        [(k, r["source"], r["size"], t) for k, (r, t) in enumerate(zip(sources, wanted))],
        f"number int, source {rows.schema['source'].dataType.simpleString()}, source_size long, target double")
    total, texts = sum(sizes), sum(r["texts"] for r in sources)
    block = max(1, total // max(1, BLOCKS_PER_TEXT * texts))
    blocks = np.array([-(-size // block) for size in sizes], np.int64)
    # The last block of a source is short; slots make up for it.
    slots = np.array([t * b / s if s else 0 for t, b, s in zip(wanted, blocks, sizes)])
    edges = np.cumsum(slots) / max(slots.sum(), 1e-300)
    length = int(round(slots.sum()))

    @F.pandas_udf("int")
    def source_of(slot: pd.Series) -> pd.Series:
        points = slot.to_numpy().astype(np.uint64) * _GOLDEN / 2.0**64
        return pd.Series(np.minimum(np.searchsorted(edges, points, "right"), len(edges) - 1).astype(np.int32))

    dealt = spark.range(length).select(F.col("id").alias("slot"), source_of("id").alias("number"))
    ranked = running_totals(dealt, ["number"], ["slot"], {"rank": F.lit(1).cast("long")})
    count = F.get(F.lit([int(b) for b in blocks] or [0]), F.col("number"))
    # Discrepancy may deal a source at its limit a slot too many.
    ranked = (ranked.where((count > 0) & (F.col("rank") < MOST_REPEATS * count))
              .select("slot", "number", F.expr("rank").alias("rank"), (F.col("rank") % count).alias("block")))

    placed = rows.where("size > 0").join(F.broadcast(table.select("number", F.col("source").alias("_s"))),
                                         F.col("source").eqNullSafe(F.col("_s")))
    placed = running_totals(placed.select("row", "number", "size", F.xxhash64(F.lit(seed), "row").alias("_turn")),
                            ["number"], ["_turn", "row"], {"start": "size"})
    cut = placed.select("row", "number", "size", "start", F.explode(F.sequence(
        F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))).alias("block"))
    low = F.greatest("start", F.col("block") * block)
    high = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    cut = cut.select("number", "block", "row", (low - F.col("start")).alias("first"), (high - low).alias("words"))
    return ranked.join(cut, ["number", "block"]).select("slot", "row", "first", "words"), table


def mix_sources(df: DataFrame, text_column: str = "text", source_column: str = "source",
                id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every row of ``df``.

    Sizes count words (a null text has none); ``taken`` is how many words the
    mix takes from the row, repeats included, at most twice its size.  A null
    source is a source.  Rows equal in id and text share their turns evenly
    by position.  Columns of ``df`` with one of the four names are replaced.
    """
    df = df.drop("size", "source_size", "target", "taken")
    size = F.coalesce(F.regexp_count(text_column, F.lit(N_WORDS)), F.lit(0)).cast("long")
    key = F.xxhash64(id_column, source_column, text_column)
    sized = stored(df.select(key.alias("row"), F.col(source_column).alias("source"), size.alias("size")))
    same = sized.groupBy("row", "source", "size").agg(F.count("*").alias("copies"))
    schedule, table = mix_schedule(
        same.select("row", "source", (F.col("size") * F.col("copies")).alias("size")), seed)
    name = free_name(df, "_row")
    taken = schedule.groupBy("row").agg(F.sum("words").alias("_all"))
    mixed = (same.join(taken, "row", "left").join(F.broadcast(table.drop("number").withColumnRenamed("source", "_s")),
                                                  F.col("source").eqNullSafe(F.col("_s")))
             .select(F.col("row").alias(name), "size", "source_size", "target",
                     F.floor(F.coalesce("_all", F.lit(0)) / F.col("copies")).alias("taken")))
    return df.withColumn(name, key).join(mixed, name).select(
        *df.columns, "size", "source_size", "target", "taken")


def mixed_rows(df: DataFrame, text_column: str = "text", source_column: str = "source",
               id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """The rows of ``df`` as often as the mix takes them, to the nearest whole text.

    A row appears twice, once or not at all; one without words not at all.
    All columns of ``df`` stay as they are.
    """
    row, time = free_name(df, "_row"), free_name(df, "_time")
    slim = df.select(*dict.fromkeys([id_column, source_column, text_column]))
    key = F.xxhash64(id_column, source_column, text_column)
    times = (mix_sources(slim, text_column, source_column, id_column, seed)
             .where("size > 0").groupBy(key.alias(row))
             .agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias(time)))
    return (df.withColumn(row, key).join(times.where(F.col(time) > 0), row)
            .withColumn(time, F.explode(F.sequence(F.lit(1), time))).select(*df.columns))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("doc_id", "size", "source_size", "target", "taken")
