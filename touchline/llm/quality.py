"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

Terms are short patterns of character kinds (letters, capitals, digits, each
punctuation mark, line breaks) and of words that repeat their predecessor, so
the model reads form rather than vocabulary and works in any language.  Their
weighted counts are projected onto the leading singular directions of a
bounded sample of labelled texts.  The labelled vectors are broadcast; each
task multiplies its texts with them in blocks, which gives the exact cosine to
every labelled text, and the nearest ones vote with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from touchline.llm.storage import bound_batches
from touchline.llm.text import mix, text_bytes, text_chunks, word_hashes

#: Labelled texts that the model is fitted on at most, and that are broadcast.
LABELLED = 4000
#: Hashed terms, latent dimensions and voting neighbours.
TERMS = 2048
LATENT = 48
NEIGHBOURS = 25
#: Lowest score of a text that counts as good.
CUTOFF = 0.3
_BLOCK = 256

_KIND = np.arange(256, dtype=np.uint64)
_KIND[97:123] = _KIND[128:] = 97
_KIND[65:91] = 65
_KIND[48:58] = 48


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of every hashed term, one row per text."""
    data, offsets = text_bytes(column)
    kinds = _KIND[data]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    starts = np.ones(len(data), bool)
    starts[1:] = (kinds[1:] != kinds[:-1]) | (row[1:] != row[:-1])
    kinds, row = kinds[starts], row[starts]
    out = np.zeros(len(column) * TERMS, np.float32)
    for size in (2, 3, 4):
        if len(kinds) >= size:
            n = len(kinds) - size + 1
            code = np.full(n, size, np.uint64)
            for k in range(size):
                code = code << np.uint64(8) | kinds[k:k + n]
            inside = row[:n] == row[size - 1:]
            term = (mix(code[inside]) % np.uint64(TERMS - 1)).astype(np.int64)
            out += np.bincount(row[:n][inside] * TERMS + term, minlength=len(out))
    words, firsts = word_hashes(data, offsets, lower=True)
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    owner = np.searchsorted(firsts, again, "right") - 1
    inside = again > firsts[owner]
    out += np.bincount(owner[inside] * TERMS + TERMS - 1, minlength=len(out))
    return out.reshape(len(column), TERMS)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


@dataclass
class QualityModel:
    """Term weights, latent directions, and the labelled vectors that vote."""

    weights: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray) -> QualityModel:
        weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))).astype(np.float32) + 1
        rows = np.log1p(counts, dtype=np.float32)
        rows *= weights
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)
        # Randomised subspace iteration for the leading right singular vectors.
        basis = np.random.default_rng(7).standard_normal((rows.shape[1], LATENT + 16)).astype(np.float32)
        for _ in range(5):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
        directions = (basis @ turn.T)[:, :LATENT].astype(np.float32)
        return cls(weights, directions, _unit(rows @ directions), labels.astype(np.float32))

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of good texts among the nearest labelled ones."""
        if not len(self.labels):
            return np.full(len(counts), 0.5)
        latent = _unit(_unit(np.log1p(counts) * self.weights) @ self.directions)
        near = latent @ self.vectors.T
        size = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, size - 1, axis=1)[:, :size]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(np.float64)
        total = weight.sum(axis=1)
        vote = (weight * self.labels[top]).sum(axis=1) / np.maximum(total, 1e-12)
        return np.where(total > 0, np.minimum(vote, 1.0), float(self.labels.mean()))


def fit_quality(df: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                text_column: str = "text", labelled: int = LABELLED) -> QualityModel:
    """Fit on at most ``labelled`` texts, drawn by a hash of their id.

    ``labels`` has the id and ``quality`` (0 or 1); rows with a null are ignored.
    """
    bound_batches(df.sparkSession)
    chosen = (labels.select(F.col(id_column).alias("_id"), F.col("quality").alias("_label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id").limit(labelled))
    rows = df.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        F.broadcast(chosen), "_id")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "_text"):
            counts = np.minimum(term_counts(batch["_text"]), 65535).astype(np.uint16)
            yield pa.record_batch([batch["_id"], batch["_label"].cast(pa.float32()),
                                   pa.array([c.tobytes() for c in counts], pa.binary())],
                                  ["_id", "_label", "counts"])

    kind = df.schema[id_column].dataType.simpleString()
    found = rows.mapInArrow(count, f"_id {kind}, _label float, counts binary").toArrow()
    order = np.argsort(np.asarray(found["_id"]), kind="stable")
    counts = np.empty((len(found), TERMS), np.uint16)
    for k, row in enumerate(found["counts"]):
        counts[k] = np.frombuffer(row.as_buffer(), np.uint16)
    labels = np.asarray(found["_label"])[order]
    del found
    pa.default_memory_pool().release_unused()
    return QualityModel.fit(counts[order], labels)


def with_quality(df: DataFrame, model: QualityModel, text_column: str = "text",
                 name: str = "quality_score") -> DataFrame:
    """Add a score from 0 to 1 to every row; higher means more likely good.

    Null and empty texts get the share of good labels.  A column of that name
    is replaced.
    """
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop(name)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, text_column):
            scores = [shared.value.scores(term_counts(batch[text_column].slice(k, _BLOCK)))
                      for k in range(0, len(batch), _BLOCK)]
            yield batch.append_column(name, pa.array(np.concatenate(scores)))

    return df.mapInArrow(run, StructType(df.schema.fields + [StructField(name, DoubleType())]))


def held_out(id_column: str = "doc_id"):
    """A fixed fifth of all ids, which no model is fitted on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, fitted outside the held-out fifth."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    scored = with_quality(documents, fit_quality(documents, labels), name="score").drop("text")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
