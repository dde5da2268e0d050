"""Whitening of embeddings whose vectors repeat.

Identical vectors are grouped first, so that everything after costs as much as
there are distinct ones.  Each counts once or as often as it occurs.  Tasks
subtract the mean and multiply their vectors by their own transpose; the sum of
these products is the covariance, whose eigenvectors give uncorrelated
components of variance one.  Each distinct vector is whitened once and joined
back to its rows; the few that make up a large part of all rows are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import shuffle_partitions, stored

#: Components that are kept.
COMPONENTS = 16
#: Directions with a smaller share of the largest variance hold nothing but rounding.
_LEAST = 1e-12


@dataclass
class Whitening:
    """What was fitted: number of vectors, sums, mean, and the leading components.

    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity, measured on them.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def finite(vector: Column | str) -> Column:
    """Whether a vector is there, without null, infinite or undefined entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all tasks of ``part(vectors, weights)``, a matrix, added up line by line."""
    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch["vector"]), np.asarray(batch["weight"]))
                total = own if total is None else total + own
        if total is not None:
            kind = total.dtype.str
            yield pa.record_batch([pa.array(range(len(total))), pa.array([line.tobytes() for line in total], pa.binary()),
                                   pa.array([kind] * len(total))], ["line", "sum", "kind"])

    def add(table: pa.Table) -> pa.Table:
        kind = table["kind"][0].as_py()
        total = sum(np.frombuffer(line, kind) for line in table["sum"].to_pylist())
        return pa.table({"line": table["line"][:1], "sum": pa.array([total.tobytes()], pa.binary()), "kind": [kind]})

    schema = "line long, sum binary, kind string"
    lines = vectors.select("vector", "weight").mapInArrow(parts, schema).groupBy("line").applyInArrow(add, schema)
    return np.stack([np.frombuffer(r["sum"], r["kind"]) for r in lines.orderBy("line").collect()])


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray) -> np.ndarray:
    def product(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = rows - mean
        return rows.T @ (rows * weights[:, None])

    return _total(vectors, product) / n


def _sums(vectors: DataFrame) -> np.ndarray:
    return _total(vectors, lambda rows, weights: (weights @ rows)[None])[0]


def _fit(vectors: DataFrame, n: int, components: int) -> Whitening:
    sums = _sums(vectors)
    covariance = _covariance(vectors, n, sums / n)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > _LEAST * max(variances.max(), 1e-300)]
    return Whitening(n, sums, directions[:, order], variances[order], variances[order] / np.trace(covariance))


def whiten(df: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS,
           by_count: bool = False) -> tuple[DataFrame, Whitening]:
    """``df`` with a column ``whitened`` (array of doubles), and what was fitted.

    With ``by_count`` a vector weighs as much as it has rows, else all distinct
    vectors weigh the same.  Whole numbers are summed exactly.  ``whitened`` has
    at most ``components`` entries, by falling variance; directions without
    variance are left out.  It is null where the vector is null, holds null or
    non-finite entries, or has another length than most.  A column named
    ``whitened`` is replaced; all others stay as they are.
    """
    df = df.drop("whitened")
    vector = F.when(finite(f"`{vector_column}`"), F.col(f"`{vector_column}`"))
    # Two hashes of 64 bits: no two vectors share both.
    keys = [F.xxhash64(vector).alias("key"), F.xxhash64(F.lit(13), vector).alias("key2")]
    distinct = stored(df.select(vector.alias("vector")).where("vector is not null")
                      .groupBy("vector").agg(F.count("*").alias("copies")))
    weight = F.col("copies") if by_count else F.lit(1).cast("long")
    sizes = (distinct.groupBy(F.size("vector").alias("size")).agg(F.sum("copies").alias("rows"), F.sum(weight).alias("n"))
             .where("size > 0").orderBy(F.desc("rows"), F.desc("size")).first())
    if not sizes:
        nothing = np.zeros(0)
        return df.withColumn("whitened", F.lit(None).cast("array<double>")), Whitening(0, nothing, np.zeros((0, 0)), nothing, nothing)
    vectors = distinct.where(F.size("vector") == sizes["size"]).withColumn("weight", weight)
    fit = _fit(vectors, sizes["n"], components)
    mean, turn = fit.sums / fit.n, fit.directions / np.sqrt(fit.variances)

    def turned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (_matrix(batch["vector"]) - mean) @ turn
            places = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1])
            yield pa.record_batch([batch["key"], batch["key2"], batch["copies"], batch["weight"],
                                   pa.ListArray.from_arrays(places, pa.array(rows.ravel()))],
                                  ["key", "key2", "copies", "weight", "vector"])

    whitened = stored(vectors.select("vector", "copies", "weight", F.xxhash64("vector").alias("key"),
                                     F.xxhash64(F.lit(13), "vector").alias("key2"))
                      .mapInArrow(turned, "key long, key2 long, copies long, weight long, vector array<double>"))
    if turn.shape[1]:
        spread = _covariance(whitened, fit.n, _sums(whitened) / fit.n)
        fit.identity_error = float(np.abs(spread - np.eye(len(spread))).max())

    # At most as many vectors as there are partitions can fill one each.
    frequent = F.col("copies") * shuffle_partitions(df) >= sizes["rows"]
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), *keys)
    found = whitened.select("key", "key2", "copies", F.col("vector").alias("whitened"))
    often = F.broadcast(found.where(frequent).drop("copies"))
    joined = rows.join(often, ["key", "key2"]).unionByName(
        rows.join(often, ["key", "key2"], "left_anti").join(found.where(~frequent).drop("copies"), ["key", "key2"], "left"))
    return joined.select("row.*", "whitened"), fit


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Leading components of every embedding on a grid of 1/64, distinct vectors weighing the same."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").where(finite("embedding"))
    grid = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    whitened, fit = whiten(rows.select("vec_id", grid.alias("x")), "x")
    sums = F.array(*[F.lit(int(s)) for s in fit.sums]).cast("array<long>")
    from_mean = F.zip_with("x", sums, lambda x, s: F.lit(fit.n) * x - s)
    deviation = F.aggregate(from_mean, F.lit(0).cast("long"), lambda total, d: total + d * d)
    explained = F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>")
    return whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(fit.identity_error).alias("identity_error"))
