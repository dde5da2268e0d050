"""Epsilon grid order join: all pairs of vectors within a cosine similarity.

Unit vectors with cosine >= t are at most eps = sqrt(2 - 2t) apart.  Vectors
are sorted by the eps-wide grid cells of their leading principal dimensions
and cut into intervals of the sequence.  Two intervals are joined recursively:
a pair whose bounding boxes lie more than eps apart is skipped, a short pair
is compared in full, and any other is halved.  The result is exact for every
choice of dimensions, so these are fitted on a bounded sample.

Equal vectors are compared once.  A vector is copied to the pairs of its interval
with those whose boxes it is within eps of; only counts and spanning links leave the comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from touchline.llm.components import components
from touchline.llm.storage import stored

THRESHOLD = 0.95
#: Vectors in an interval, unless that makes more than ``MAX_INTERVALS``.
INTERVAL = 4096
#: Bounds the table of bounding boxes that tasks receive (64 bytes each).
MAX_INTERVALS = 50_000
#: Leading dimensions that make up the grid and the boxes.
GRID_DIMENSIONS = 8
#: Vectors that the principal dimensions are fitted on.
SAMPLE = 5000
_LEAF = 512
#: Beyond this distance from the threshold single precision decides.
_MARGIN = 1e-4


def _unit(rows: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, padded with zeros, and their lengths."""
    lengths = np.asarray(rows.value_lengths(), dtype=np.int64)
    out = np.zeros((len(rows), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = np.asarray(rows.flatten(), dtype=np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True), lengths


def _placed(axes: np.ndarray, width: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = (_unit(batch["embedding"], len(axes))[0] @ axes).astype(np.float32)
            cells = np.floor(places / width).astype(np.int32)
            yield pa.record_batch([
                batch["node"], batch["copies"], batch["embedding"],
                *(pa.FixedSizeListArray.from_arrays(x.reshape(-1), x.shape[1]).cast(pa.list_(t))
                  for x, t in ((cells, pa.int32()), (places, pa.float32())))],
                ["node", "copies", "embedding", "cells", "places"])

    return run


def _apart(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distance between boxes; a point is a box, too."""
    return np.linalg.norm(np.maximum(0, np.maximum(lows - high, low - highs)), axis=-1)


def _to_pairs(low: np.ndarray, high: np.ndarray, width: float):
    """Copy every vector to the pairs that its interval forms with those in its reach."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.asarray(batch["block"])
            for own in np.unique(block):
                rows = batch.filter(pa.array(block == own))
                places = np.asarray(rows["places"].flatten()).reshape(len(rows), -1)
                for other in np.flatnonzero(_apart(low[own], high[own], low, high) <= width):
                    near = rows.filter(pa.array(_apart(places, places, low[other], high[other]) <= width))
                    pair = min(own, other) * len(low) + max(own, other)
                    yield near.append_column("pair", pa.array(np.full(len(near), pair, np.int64)))

    return run


def close_pairs(a: np.ndarray, b: np.ndarray, places_a: np.ndarray, places_b: np.ndarray,
                threshold: float, width: float, same: bool, at: tuple[int, int] = (0, 0)
                ) -> Iterator[tuple[int, int, np.ndarray]]:
    """(first row, first column, matches) of the parts of two intervals that hold matches."""
    gap = np.maximum(0, np.maximum(places_b.min(0) - places_a.max(0), places_a.min(0) - places_b.max(0)))
    if np.linalg.norm(gap) > width or same and at[0] > at[1]:
        return
    if max(len(a), len(b)) <= _LEAF:
        found = a.astype(np.float32) @ b.astype(np.float32).T
        match = found >= threshold
        for i, j in zip(*np.nonzero(np.abs(found - threshold) < _MARGIN)):
            match[i, j] = a[i] @ b[j] >= threshold
        if same and at[0] == at[1]:
            np.fill_diagonal(match, False)
        if match.any():
            yield *at, match
        return
    for i in range(0, len(a), half := max(_LEAF, 1 << (max(len(a), len(b)) - 1).bit_length() - 1)):
        for j in range(0, len(b), half):
            yield from close_pairs(a[i:i + half], b[j:j + half], places_a[i:i + half],
                                   places_b[j:j + half], threshold, width, same, (at[0] + i, at[1] + j))


def _joined(dimensions: int, threshold: float, width: float, intervals: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("block", "ascending"), ("place", "ascending")])
        block = np.asarray(table["block"])
        first, second = divmod(table["pair"][0].as_py(), intervals)
        same = first == second
        if not same and block[0] == block[-1]:  # nothing of the other interval is near
            return pa.table({name: pa.array([], pa.int64()) for name in ("a", "b", "links")})
        vectors, lengths = _unit(table["embedding"].combine_chunks(), dimensions)
        places = np.asarray(table["places"].combine_chunks().flatten()).reshape(len(block), -1)
        node, copies = np.asarray(table["node"]), np.asarray(table["copies"])
        cut = int(np.searchsorted(block, block[0], "right"))
        left, right = slice(0, cut), slice(0 if same else cut, len(block))
        links, label = np.zeros(len(block), np.int64), np.arange(len(block))
        for i, j, match in close_pairs(vectors[left], vectors[right], places[left], places[right],
                                       threshold, width, same):
            j += right.start
            rows, columns = slice(i, i + match.shape[0]), slice(j, j + match.shape[1])
            match &= lengths[rows, None] == lengths[columns]
            links[rows] += match @ copies[columns]
            if not (same and i == j):
                links[columns] += copies[rows] @ match
            for k in np.flatnonzero(match.any(axis=1)):
                met = np.unique(label[np.append(j + np.flatnonzero(match[k]), i + k)])
                if len(met) > 1:
                    label[np.isin(label, met)] = met[0]
        some = links > 0
        return pa.table({"a": node[some], "b": node[label[some]], "links": links[some]})

    return run


def cosine_components(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                      threshold: float = THRESHOLD, interval: int = INTERVAL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``df``.

    ``n_links`` counts the other rows with cosine >= ``threshold`` in double
    precision, copies included; ``component_id`` is the smallest id reachable
    over links and ``kept`` marks the row that has it.  A vector that is null,
    empty or zero, or holds null or non-finite components, links with nothing,
    and so do vectors of different lengths.  A null id stays null in a
    component of its own and otherwise takes its links' component.
    """
    vector = F.col(vector_column)
    usable = (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0))
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), vector.alias("embedding"),
                     F.when(usable, F.xxhash64(vector)).alias("node"))
    rows = stored(rows)
    distinct = (rows.where("node is not null").groupBy("node")
                .agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    size = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not size[0]:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    width = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-5
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").toArrow()
    sample = _unit(sample["embedding"].combine_chunks(), size[1])[0]
    axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(size[1], size[1]))[1][:, ::-1][:, :GRID_DIMENSIONS]

    intervals = -(-size[0] // max(interval, -(-size[0] // MAX_INTERVALS)))
    kind = distinct.schema["embedding"].dataType.simpleString()
    ordered = stored(
        distinct.mapInArrow(_placed(axes, width), f"node long, copies long, embedding {kind}, cells array<int>, places array<float>")
        .repartitionByRange(intervals, "cells", "node").sortWithinPartitions("cells", "node")
        .withColumn("block", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id()).drop("cells"))
    dimensions = range(axes.shape[1])
    boxes = ordered.groupBy("block").agg(
        F.array(*[F.min(F.col("places")[k]) for k in dimensions]).alias("low"),
        F.array(*[F.max(F.col("places")[k]) for k in dimensions]).alias("high")).collect()
    low = np.full((max(b["block"] for b in boxes) + 1, len(dimensions)), np.inf, np.float32)
    high = -low
    for box in boxes:
        low[box["block"]], high[box["block"]] = box["low"], box["high"]
    pairs = ordered.mapInArrow(_to_pairs(low, high, width), 
        StructType(ordered.schema.fields + [StructField("pair", LongType())]))
    found = stored(pairs.groupBy("pair").applyInArrow(
        _joined(size[1], threshold, width, len(low)), "a long, b long, links long"))

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    labels = components(found.select("a", "b"))
    copies = distinct.select("node", "copies")
    rows = (rows.drop("embedding").join(copies, "node", "left").join(links, "node", "left")
            .join(labels, "node", "left").withColumn("label", F.coalesce("component", "node")))
    least = rows.where("label is not null").groupBy("label").agg(F.min("vec_id").alias("least"))
    component = F.coalesce("least", "vec_id")
    return rows.join(least, "label", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate component of every embedding."""
    return cosine_components(spark.read.parquet(f"{root}/embeddings.parquet"))
