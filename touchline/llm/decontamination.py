"""Benchmark passages in training texts, found by spaced seeds.

A spaced seed hashes a run of words but skips fixed positions in it, so words
replaced there do not hide a match.  Seeds of the benchmark are looked up in
every text; each hit fixes an alignment, on which the words are compared one
by one.  A passage counts as leaked where at least ``AGREE`` of ``COMPARED``
aligned words agree (all words of a shorter item, in the same share).

Items of fewer than ``FEW`` words also occur by chance in texts that know
nothing of the benchmark.  They reject a text only where they make up all of
it; elsewhere they are reported, and the text is kept.

Case and ASCII punctuation are ignored.  The benchmark is broadcast in blocks
of bounded size, and the texts are scanned once for each block, unshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.storage import bound_batches, stored
from touchline.llm.text import mix, text_bytes, text_chunks, word_hashes

#: Seeds for items from a number of words on: positions that count (1) and that
#: may differ (0).  No way to replace words of a leak hides it from all its seeds.
SEEDS = (
    (14, ("111011", "1100001011", "111000010001")),
    (8, ("10111", "111001", "10001011")),
    (4, ("111", "1101", "1011")),
    (3, ("111",)),
    (2, ("11",)),
    (1, ("1",)),
)
#: Aligned words that are compared at once, and the share that has to agree.
COMPARED = 16
AGREE = 0.75
#: Items of fewer words reject only a text that holds nothing else.
FEW = 8
#: Benchmark text that is broadcast at once.
BLOCK_BYTES = 16 << 20
#: Seed hits that are compared at once.
HITS = 1 << 15

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[[b for b in range(33, 127) if not chr(b).isalnum()]] = True


def _without_case(column: pa.Array) -> pa.Array:
    """The texts in small letters of any alphabet; bytes that are no UTF-8 are spelled out.

    Capitals come first, since some small letters share one (as both forms of
    the Greek sigma do).
    """
    data = column.cast(pa.large_binary())
    try:
        text = data.cast(pa.large_string())
    except pa.ArrowInvalid:
        text = pa.array([t and t.decode(errors="backslashreplace") for t in data.to_pylist()], pa.large_string())
    return pc.utf8_lower(pc.utf8_upper(text))


def plain_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and punctuation, and where each text's begin."""
    data, offsets = text_bytes(_without_case(column))
    kept = ~_PUNCTUATION[data]
    return word_hashes(data[kept], np.concatenate([[0], np.cumsum(kept)])[offsets])


def _seeds(words: np.ndarray, positions: tuple[int, ...]) -> np.ndarray:
    """Hash of the words at ``positions`` from every start."""
    n = max(len(words) - positions[-1], 0)
    total = np.zeros(n, np.uint64)
    for k in positions:
        total += words[k:k + n] * np.uint64(0x9E3779B97F4A7C15 + 2 * k)
    return mix(total, len(positions))


def _best(found: np.ndarray) -> np.ndarray:
    """The column with most agreeing words of each (row, item, agreeing words, first word)."""
    found = found[:, np.lexsort(found[::-1])]
    last = np.ones(found.shape[1], bool)
    last[:-1] = (found[:2, 1:] != found[:2, :-1]).any(axis=0)
    return found[:, last]


class BenchmarkIndex:
    """Seeds of a block of benchmark items, with their words for comparison."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        self.ids = ids
        self.words, self.offsets = plain_words(texts)
        self.sizes = np.diff(self.offsets)
        self.item = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.tables = []
        below = np.inf
        for least, masks in SEEDS:
            own = (self.sizes >= least) & (self.sizes < below)
            below = least
            for mask in masks if own.any() else ():
                pattern = tuple(k for k, on in enumerate(mask) if on == "1")
                hashes = _seeds(self.words, pattern)
                item = self.item[:len(hashes)]
                place = np.flatnonzero(own[item] & (np.arange(len(hashes)) + pattern[-1] < self.offsets[item + 1]))
                place = place[np.argsort(hashes[place], kind="stable")]
                known = np.zeros(1 << 20, bool)
                known[hashes[place] >> np.uint64(44)] = True
                self.tables.append((pattern, known, hashes[place], place))

    def _hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in the texts and in the benchmark that share a seed, some at a time."""
        for pattern, known, ranked, place in self.tables:
            hashes = _seeds(words, pattern)
            hits = np.flatnonzero(known[hashes >> np.uint64(44)])
            first = np.searchsorted(ranked, hashes[hits])
            count = np.searchsorted(ranked, hashes[hits], "right") - first
            ends = np.cumsum(count)
            for start in range(0, int(count.sum()), HITS):
                k = np.arange(start, min(start + HITS, ends[-1]))
                hit = np.searchsorted(ends, k, "right")
                yield hits[hit], place[first[hit] + k - (ends - count)[hit]]

    def matches(self, column: pa.Array) -> np.ndarray:
        """Row, item, agreeing words and first word of the best alignment of each pair.

        The last line is 1 where the match rejects the text, otherwise 0.
        """
        words, offsets = plain_words(column)
        around = np.arange(1 - COMPARED, COMPARED)
        found = [np.zeros((4, 0), np.int64)]
        for here, there in self._hits(words):
            row, item = np.searchsorted(offsets, here, "right") - 1, self.item[there]
            # The alignment reaches as far as both the text and the item do.
            low = -np.minimum(here - offsets[row], there - self.offsets[item])
            high = np.minimum(offsets[row + 1] - here, self.offsets[item + 1] - there)
            equal = (words.take(here[:, None] + around, mode="clip")
                     == self.words.take(there[:, None] + around, mode="clip"))
            equal &= (around >= low[:, None]) & (around < high[:, None])
            sums = np.zeros((len(here), len(around) + 1), np.int64)
            np.cumsum(equal, axis=1, out=sums[:, 1:])
            width = np.minimum(COMPARED, self.sizes[item])
            leak = high - low >= width
            leak &= (sums[:, COMPARED:] - sums[:, :-COMPARED]).max(axis=1) >= AGREE * width
            row, item, low, high, shift = np.unique(
                np.stack([row, item, here + low, here + high, there - here])[:, leak], axis=1)
            agreeing = [np.count_nonzero(words[a:b] == self.words[a + s:b + s]) for a, b, s in zip(low, high, shift)]
            found.append(_best(np.stack([row, item, np.array(agreeing, np.int64), low - offsets[row]])))
        found = _best(np.concatenate(found, axis=1))
        size = self.sizes[found[1]]
        return np.vstack([found, (size >= FEW) | (size == np.diff(offsets)[found[0]])])


def _indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[BenchmarkIndex]:
    """The benchmark in blocks of about ``BLOCK_BYTES`` of text."""
    bound_batches(benchmark.sparkSession)
    items = benchmark.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow()
        yield BenchmarkIndex(rows["id"].combine_chunks(), rows["text"].combine_chunks())


def find_leaks(df: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each text and benchmark item that it holds.

    Columns: the ids, ``first_word`` (counted without punctuation),
    ``agreeing_words`` and ``rejects``, which is false for an item of fewer than
    ``FEW`` words within a longer text.  Null and empty texts and items match
    nothing; repeated rows are reported each.
    """
    texts = df.select(id_column, text_column)
    kinds = [frame.schema[c].dataType.simpleString() for frame, c in ((df, id_column), (benchmark, item_column))]
    schema = f"`{id_column}` {kinds[0]}, `{item_column}` {kinds[1]}, first_word long, agreeing_words long, rejects boolean"

    def report(index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches, text_column):
                row, item, agreeing, first, rejects = map(pa.array, index.value.matches(batch[text_column]))
                yield pa.record_batch(
                    [batch[id_column].take(row), index.value.ids.take(item), first, agreeing, rejects.cast(pa.bool_())],
                    [id_column, item_column, "first_word", "agreeing_words", "rejects"])

        return run

    out = None
    for index in _indexes(benchmark, item_column, item_text_column):
        part = texts.mapInArrow(report(df.sparkSession.sparkContext.broadcast(index)), schema)
        out = part if out is None else out.unionAll(part)
    return out


def without_leaks(df: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``df`` that no benchmark item rejects, unchanged.

    An item of fewer than ``FEW`` words rejects only a text that it makes up.
    """
    def keep(index) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_chunks(batches, text_column):
                clean = np.ones(len(batch), bool)
                row, *_, rejects = index.value.matches(batch[text_column])
                clean[row[rejects > 0]] = False
                yield batch.filter(pa.array(clean))

        return run

    for number, index in enumerate(_indexes(benchmark, item_column, item_text_column)):
        # Stored in between, or each task would hold all blocks of the benchmark.
        df = stored(df) if number else df
        df = df.mapInArrow(keep(df.sparkSession.sparkContext.broadcast(index)), df.schema)
    return df


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the passage."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                      spark.read.parquet(f"{root}/benchmark.parquet"))
