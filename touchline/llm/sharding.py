"""Histogram sort of texts into shards of nearly equal size.

Rows are ordered by (hash of the text, hash of the id).  Exact byte counts per
range of that order, summed over all partitions, show where each shard has to
end; only the ranges that hold a boundary are counted again, a thousand times
finer each round, until every boundary is within tolerance.  Then the rows
move once.

Equal texts are neighbours in the order and share a shard: a boundary that falls
among them moves to their nearer end.  Only copies that together exceed a shard
are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.storage import shuffle_partitions, stored

SHARDS = 8
#: Accepted distance of a boundary from its ideal place, as a share of a shard.
TOLERANCE = 0.002
#: Bits of the key that one round of counting refines.
_STEP = 10
_BITS = 63


def _order_keys(text_column: str, id_column: str, df: DataFrame) -> list[Column]:
    """Two non-negative 63-bit keys that order the rows."""
    text = F.coalesce(text_column, F.lit(""))
    row = [F.col(c) for c in df.columns if c == id_column]
    return [F.shiftrightunsigned(F.xxhash64(F.lit(k), *c), 1).alias(name)
            for k, (name, c) in enumerate({"_major": [text], "_minor": [*row, text]}.items())]


def _refine(keys: DataFrame, column: str, targets: dict[int, float], slack: float) -> dict[int, tuple]:
    """For each target, the smallest boundary found with its byte count below.

    A boundary b puts rows with key < b below.  The search ends within
    ``slack`` of the target or at a single key: then (key, bytes below it,
    bytes of it).
    """
    open_ = {k: (0, 0, t) for k, t in targets.items()}  # prefix, bytes below the prefix, target
    done: dict[int, tuple] = {}
    bits = 0
    while open_:
        step = min(_STEP, _BITS - bits)
        high = F.shiftright(F.col(column), _BITS - bits) if bits else F.lit(0).cast("long")
        part = F.shiftright(F.col(column), _BITS - bits - step)
        counted: dict[int, int] = {r["part"]: r["size"] for r in
                                   keys.where(high.isin(sorted({p for p, _, _ in open_.values()})))
                                   .groupBy(part.alias("part")).agg(F.sum("_size").alias("size")).collect()}
        bits += step
        still = {}
        for k, (prefix, below, target) in open_.items():
            for p in range(prefix << step, (prefix + 1) << step):
                size = counted.get(p, 0)
                if below + size >= target:
                    break
                below += size
            near = min((abs(below - target), p, below), (abs(below + size - target), p + 1, below + size))
            if near[0] <= slack:
                done[k] = (near[1] << (_BITS - bits), near[2], 0)
            elif bits == _BITS:
                done[k] = (p, below, size)
            else:
                still[k] = (p, below, target)
        open_ = still
    return done


def shard_by_size(df: DataFrame, shards: int = SHARDS, text_column: str = "text",
                  id_column: str = "doc_id", tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``size`` (UTF-8 bytes + 1), ``shard`` and ``slot`` to every row of ``df``.

    Slots count from 0 without gaps within a shard.  A null text has size 1.
    Rows that are equal in id and text can't be told apart and stay together.
    Columns of ``df`` with one of the three names are replaced.
    """
    df = df.drop("size", "shard", "slot")
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1
    order = _order_keys(text_column, id_column, df)
    keys = stored(df.select(*order, size.alias("_size")))
    total = keys.agg(F.sum("_size")).first()[0] or 0
    slack = tolerance * total / shards
    bounds = []
    for k, (key, below, own) in sorted(_refine(
            keys, "_major", {k: total * k / shards for k in range(1, shards)}, slack).items()):
        minor = 0
        if 0 < own <= total / shards:  # the copies of one text span the boundary
            key += total * k / shards - below > own / 2
        elif own:
            (minor, _, within), = _refine(keys.where(F.col("_major") == key), "_minor",
                                          {0: total * k / shards - below}, slack).values()
            minor += within > 0
        bounds.append((key, minor))

    shard = F.lit(0)
    for key, minor in bounds:
        shard = shard + ((F.col("_major") > key) | (F.col("_major") == key) & (F.col("_minor") >= minor)).cast("int")
    # Slices of a shard by the second key, which spreads copies of a text, too.
    slices = max(1, shuffle_partitions(df) // shards)
    piece = F.shiftright("_minor", _BITS - 31) * slices
    piece = F.shiftright(piece, 31).cast("int")
    counts = keys.groupBy(shard.alias("shard"), piece.alias("_slice")).agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("shard", "_slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    offsets = {(r["shard"], r["_slice"]): r["_first"] for r in first.collect()}  # one per output slice
    start = F.lit([offsets.get((s, p), 0) for s in range(shards) for p in range(slices)])
    within = Window.partitionBy("shard", "_slice").orderBy("_minor", "_major")
    return (df.select("*", *order, size.alias("size")).withColumn("shard", shard).withColumn("_slice", piece)
            .withColumn("slot", F.row_number().over(within) - 1
                        + F.get(start, F.col("shard") * slices + F.col("_slice")))
            .select(*df.columns, "size", "shard", F.col("slot").cast("long").alias("slot")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, under the law of equal bytes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    slim = documents.withColumn("text_crc32", crc)
    return shard_by_size(slim).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
