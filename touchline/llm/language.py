"""Language identification from averaged subword embeddings.

A text is cut into subwords: runs of a few bytes within a word, the blanks
around it included.  Each subword is hashed to a row of an embedding table; the
mean of the rows goes through a linear softmax over the languages.  Table and
softmax are trained together by stochastic gradient descent on a bounded sample
of labelled texts.

A part of the sample takes no part in training.  It sets the temperature that
makes the scores match observed accuracy, and the score below which a
prediction is better rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from touchline.llm.storage import bound_batches
from touchline.llm.text import text_bytes, text_chunks

#: Labelled texts that a model is fitted on at most, in equal parts by language.
LABELLED = 8000
#: Languages learnt at most; the most frequent ones come first.
LANGUAGES = 400
#: Subwords drawn from the whole of each labelled text.
DRAWS = 512
#: Bytes in a subword, rows of the embedding table and their length.
SIZES = (2, 3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
#: Share of accepted predictions that have to be right on the texts kept for calibration.
PRECISION = 0.99
#: Result for texts without any letter.
UNDETERMINED = "und"

_EPOCHS = 8
_BATCH = 64
_RATE = 4.0
#: Subwords that a text is reduced to in turn, so that short texts are learnt as well.
_WIDTHS = (16, 64, DRAWS)
#: Subwords that are looked up at once.
_BLOCK = 1 << 17

#: Bytes of letters: a-z and everything beyond ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


def small_letters(column: pa.Array) -> pa.Array:
    """The texts in small letters; bytes that are no UTF-8 become replacement marks."""
    data = column.cast(pa.large_binary())
    try:
        text = data.cast(pa.large_string())
    except pa.ArrowInvalid:
        text = pa.array([t and t.decode(errors="replace") for t in data.to_pylist()], pa.large_string())
    return pc.utf8_lower(text)


def subwords(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of every subword of lower-cased texts, one size after the other."""
    data, offsets = text_bytes(column)
    # One blank before each text and one at the end keep texts apart.
    padded = np.full(len(data) + len(offsets), 32, np.uint8)
    owner = np.repeat(np.arange(len(column)), np.diff(offsets))
    padded[np.arange(len(data)) + owner + 1] = np.where(_LETTER[data], data, 32)
    owner = np.repeat(np.arange(len(column)), np.diff(offsets) + 1)
    blank = padded == 32
    code = padded.astype(np.uint64)
    for size in range(2, max(SIZES) + 1):
        code = code[:-1] << np.uint64(8) | padded[size - 1:]
        if size == 2:
            inside = ~(blank[:-1] & blank[1:])
        else:
            inside = inside[:-1] & ~blank[size - 2:-1]
            inside &= ~blank[1:len(inside) + 1]
        if size in SIZES:
            at = np.flatnonzero(inside)
            spread = (code[at] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            yield owner[at], (spread >> np.uint64(64 - (BUCKETS - 1).bit_length())).astype(np.int64)


def _softmax(rows: np.ndarray) -> np.ndarray:
    rows = np.exp(rows - rows.max(axis=1, keepdims=True))
    return rows / rows.sum(axis=1, keepdims=True)


def _best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits that gives the labels the highest likelihood.

    One more text than there are counts as wrong, so that a sample without any
    error does not ask for certainty.
    """
    def loss(t: float) -> float:
        logs = np.log(np.maximum(_softmax(logits / t), 1e-300))
        return -logs[np.arange(len(labels)), labels].sum() - logs.mean()

    return min(np.geomspace(1 / 16, 16, 81), key=loss)


def _lowest_safe_score(scores: np.ndarray, right: np.ndarray, precision: float) -> float:
    """The lowest score from which on the given share of predictions is right."""
    order = np.argsort(-scores, kind="stable")
    share = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    safe = np.flatnonzero(share >= precision)
    return float(scores[order][safe[-1]]) if len(safe) else 1.0


@dataclass
class LanguageModel:
    """Embedding table, softmax weights and calibration of the languages."""

    languages: list[str]
    table: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    cutoff: float = 0.0

    @classmethod
    def fit(cls, languages: list[str], draws: np.ndarray, labels: np.ndarray,
            precision: float = PRECISION) -> LanguageModel:
        """Train on texts given as drawn subwords (one row each) and language numbers."""
        rng = np.random.default_rng(11)
        model = cls(languages, rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS,
                    np.zeros((DIMENSIONS, len(languages)), np.float32), np.zeros(len(languages), np.float32))
        kept = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
        train = np.flatnonzero(~kept)
        steps = _EPOCHS * -(-len(train) // _BATCH)
        for step in range(steps if len(languages) > 1 else 0):
            if step * _BATCH % max(len(train), 1) < _BATCH:
                order = rng.permutation(train)
            start = step * _BATCH % len(train)
            rows = order[start:start + _BATCH]
            width = _WIDTHS[step % 3]
            first = rng.integers(0, DRAWS - width + 1)
            model._learn(draws[rows, first:first + width].astype(np.int64), labels[rows],
                         _RATE * (1 - step / steps))
        if kept.any():
            hidden = [model.table[d[:_WIDTHS[k % 3]]].mean(axis=0) for k, d in enumerate(draws[kept])]
            logits = np.stack(hidden) @ model.weights + model.bias
            model.temperature = _best_temperature(logits, labels[kept])
            chances = _softmax(logits / model.temperature)
            model.cutoff = _lowest_safe_score(chances.max(axis=1), chances.argmax(axis=1) == labels[kept], precision)
        return model

    def _learn(self, drawn: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One step of gradient descent on a batch."""
        hidden = self.table[drawn].mean(axis=1)
        error = _softmax(hidden @ self.weights + self.bias)
        error[np.arange(len(labels)), labels] -= 1
        back = error @ self.weights.T / drawn.shape[1]
        self.weights -= rate / len(labels) * hidden.T @ error
        self.bias -= rate / len(labels) * error.sum(axis=0) / 10
        for k in range(DIMENSIONS):
            self.table[:, k] -= rate * np.bincount(
                drawn.ravel(), np.repeat(back[:, k], drawn.shape[1]), minlength=BUCKETS)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Calibrated chance of every language, one row for each lower-cased text."""
        # The softmax is linear in the mean, so the narrower of the two tables is averaged.
        narrow = len(self.languages) < DIMENSIONS
        table = np.ascontiguousarray((self.table @ self.weights if narrow else self.table).T, np.float64)
        total, count = np.zeros((len(table), len(column))), np.zeros(len(column))
        for owner, bucket in subwords(column):
            for start in range(0, len(owner), _BLOCK):
                own, at = owner[start:start + _BLOCK], bucket[start:start + _BLOCK]
                low = own[0]
                high = own[-1] + 1
                count[low:high] += np.bincount(own - low)
                for k, line in enumerate(table):
                    total[k, low:high] += np.bincount(own - low, line[at])
        mean = (total / np.maximum(count, 1)).T
        return _softmax(((mean if narrow else mean @ self.weights) + self.bias) / self.temperature)


def _drawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "_text"):
        found = list(subwords(small_letters(batch["_text"])))
        owner = np.concatenate([o for o, _ in found])
        bucket = np.concatenate([b for _, b in found])[np.argsort(owner, kind="stable")].astype(np.uint16)
        count = np.bincount(owner, minlength=len(batch))
        starts = np.cumsum(count) - count
        some = np.flatnonzero(count)
        rows = [bucket[starts[k] + np.random.default_rng(count[k]).integers(0, count[k], DRAWS)].tobytes() for k in some]
        yield pa.record_batch([batch["_language"].take(pa.array(some)), batch["_turn"].take(pa.array(some)),
                               pa.array(rows, pa.binary())], ["_language", "_turn", "draws"])


def fit_languages(df: DataFrame, text_column: str = "text", language_column: str = "lang",
                  id_column: str = "doc_id", labelled: int = LABELLED) -> LanguageModel:
    """Fit on at most ``labelled`` texts, drawn by hash, as many of each language.

    Rows without a language or without letters are ignored.  With no usable row
    the model knows no language and answers ``und`` to everything.
    """
    bound_batches(df.sparkSession)
    rows = df.select(F.col(text_column).alias("_text"), F.col(language_column).cast("string").alias("_language"),
                     F.xxhash64(F.lit(11), id_column, text_column).alias("_turn")).where(
        "_language is not null and _text is not null")
    counts = rows.groupBy("_language").count().orderBy(F.desc("count"), "_language").limit(LANGUAGES).collect()
    if not counts:
        return LanguageModel([], np.zeros((BUCKETS, DIMENSIONS)), np.zeros((DIMENSIONS, 0)), np.zeros(0))
    # What scarce languages leave over goes to the others.
    left, rates = labelled, {}
    for k, row in enumerate(sorted(counts, key=lambda r: r["count"])):
        share = min(row["count"], left / (len(counts) - k))
        rates[row["_language"]] = share / row["count"]
        left -= share
    rate = F.create_map(*[F.lit(x) for item in rates.items() for x in item])[F.col("_language")]
    chance = F.shiftrightunsigned("_turn", 11) / float(1 << 53)
    found = (rows.where(chance < rate).mapInArrow(_drawn, "_language string, _turn long, draws binary")
             .orderBy("_turn", "_language", "draws").limit(labelled).toArrow())
    languages = sorted(set(found["_language"].to_pylist()))
    draws = np.frombuffer(b"".join(found["draws"].to_pylist()), np.uint16).reshape(-1, DRAWS)
    labels = np.array([languages.index(x) for x in found["_language"].to_pylist()], np.int64)
    return LanguageModel.fit(languages, draws, labels)


def with_language(df: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``language``, ``language_score`` and ``language_accepted`` to every row of ``df``.

    The score is the calibrated chance that the language is right.  Predictions
    below the model's cutoff are not accepted.  A text that is null, empty or
    without any letter is ``und`` with score 0 and not accepted.  Columns of
    ``df`` with one of the three names are replaced.
    """
    bound_batches(df.sparkSession)
    shared = df.sparkSession.sparkContext.broadcast(model)
    names = ["language", "language_score", "language_accepted"]
    df = df.drop(*names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in text_chunks(batches, text_column):
            text = small_letters(batch[text_column])
            known = np.asarray(pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False)) & bool(model.languages)
            best, score = np.zeros(len(text), np.int64), np.zeros(len(text))
            if known.any():
                chances = model.scores(text)
                best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
            labels = pa.array([*model.languages, UNDETERMINED])
            yield pa.record_batch(
                [*batch.columns, labels.take(pa.array(np.where(known, best, len(model.languages)))),
                 pa.array(score), pa.array(known & (score >= model.cutoff))], [*batch.schema.names, *names])

    return df.mapInArrow(run, StructType(df.schema.fields + [
        StructField(n, t) for n, t in zip(names, (StringType(), DoubleType(), BooleanType()))]))


def held_out(id_column: str = "doc_id") -> Column:
    """A fixed third of all ids, which no model is fitted on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, fitted outside the held-out third."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~held_out()))
    return with_language(documents.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), F.col("language_accepted").alias("accepted"))
