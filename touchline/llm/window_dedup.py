"""Removal of word windows that repeat anywhere in a corpus.

A window is ``width`` consecutive words of one text.  Every word covered by a
window whose word sequence also starts anywhere else (in the same text or in
another) is removed; windows are judged on the input, so all copies go.

1. Each partition sends its window hashes; a sketch of the repeated ones tells
   which windows may occur more than once.
2. Only those windows are shuffled, by a landmark that equal windows have in
   common, and counted exactly by hash.  Repeats
   within one task are settled there and leave it as a single hash, so a
   passage that a third of all texts share stays a few rows per task.
3. The repeated positions return to their texts and the words are cut out.

Windows count as equal when their 64-bit hashes and their buckets agree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.sketch import LOG_CELLS, repeat_sketch
from touchline.llm.spans import FOUND_SCHEMA, covered, cut_repeats, found_rows, keyed
from touchline.llm.storage import shuffle_partitions
from touchline.llm.text import (
    from_planes, mix, planes, prefix_sums, sliding_minimum, span_hashes, text_bytes, text_chunks,
    windows, word_hashes)

#: Words in a window.
WIDTH = 35
#: Words whose smallest hash in a window names its bucket.
LANDMARK_WORDS = 4
_FLUSH_WINDOWS = 1_500_000
_PACKED = "bucket int, keys binary, counts binary, positions binary, hashes binary, twice binary"


def _window_hashes(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_chunks(batches, "_text"):
            yield windows(*word_hashes(*text_bytes(batch["_text"])), width)[1]

    return run


def pack_candidates(keys: np.ndarray, positions: np.ndarray, hashes: np.ndarray,
                    bucket: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Candidates of one task by bucket; repeats among them are settled here.

    ``keys`` and ``positions`` are ascending runs.  ``twice`` holds the hashes
    that this task has seen more than once; their positions travel as settled
    (hash zero).
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    again = np.concatenate([[False], same]) | np.concatenate([same, [False]])
    settled = np.zeros(len(hashes), bool)
    settled[order[again]] = True
    once = order[np.flatnonzero(np.concatenate([same, [False]]) & ~np.concatenate([[False], same]))]
    twice, home = hashes[once], bucket[once]
    bucket = np.where(settled, (positions // 256 + keys % buckets) % buckets, bucket)
    hashes = np.where(settled, np.uint64(0), hashes)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    twice = twice[np.argsort(home, kind="stable")]
    ends = np.searchsorted(np.sort(home), np.arange(buckets + 1))
    rows = []
    for k in range(buckets):
        own, more = order[cuts[k]:cuts[k + 1]], twice[ends[k]:ends[k + 1]]
        if len(own) or len(more):
            key, place = keys[own], positions[own].astype(np.uint32)
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(own) else own
            rows.append((k, key[first].tobytes(), planes(np.diff(first, append=len(own)).astype(np.uint32)),
                         planes(np.diff(place, prepend=np.uint32(0))), hashes[own].tobytes(), more.tobytes()))
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(
        zip(*rows), [pa.int32()] + [pa.binary()] * 5)],
        ["bucket", "keys", "counts", "positions", "hashes", "twice"])


def _landmarks(items: np.ndarray, width: int) -> np.ndarray:
    """Smallest hash of a few consecutive words in the window from each word on.

    Neighbouring windows mostly have the same one, so they meet in one bucket.
    """
    few = min(LANDMARK_WORDS, width)
    places = np.arange(len(items) - few + 1)
    return sliding_minimum(span_hashes(prefix_sums(items), places, places + few), width - few + 1)


def _candidates(width: int, sketch, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in text_chunks(batches, "_text"):
            items, offsets = word_hashes(*text_bytes(batch["_text"]))
            starts, hashes = windows(items, offsets, width)
            if not len(starts):
                continue
            landmarks = _landmarks(items, width)
            picked = np.flatnonzero(sketch.value.maybe_repeated(hashes))
            starts = starts[picked]
            row = np.searchsorted(offsets, starts, "right") - 1
            keys = np.asarray(batch["_text_key"], dtype=np.int64)
            bucket = (mix(landmarks[starts], 7) % np.uint64(buckets)).astype(np.int64)
            held.append((keys[row], starts - offsets[row], hashes[picked], bucket))
            count += len(picked)
            if count >= _FLUSH_WINDOWS:
                yield pack_candidates(*map(np.concatenate, zip(*held)), buckets)
                held, count = [], 0
        if count:
            yield pack_candidates(*map(np.concatenate, zip(*held)), buckets)

    return run


def _exact(table: pa.Table) -> pa.Table:
    """Positions of the windows of one bucket that occur more than once."""
    keys, positions, hashes, twice = [], [], [], []
    for row in zip(*(table[c] for c in ("keys", "counts", "positions", "hashes", "twice"))):
        key, count, place, own, more = (x.as_buffer() for x in row)
        keys.append(np.repeat(np.frombuffer(key, np.int64), from_planes(count, np.uint32)))
        positions.append(np.cumsum(from_planes(place, np.uint32), dtype=np.uint32))
        hashes.append(np.frombuffer(own, np.uint64))
        twice.append(np.frombuffer(more, np.uint64))
    keys, positions, hashes, twice = map(np.concatenate, (keys, positions, hashes, twice))
    order = np.argsort(hashes)
    ranked = hashes[order]
    repeated = (ranked == 0) | np.isin(ranked, twice)
    same = ranked[1:] == ranked[:-1]
    repeated[1:] |= same
    repeated[:-1] |= same
    found = order[repeated]
    # Rows that are equal in id and text share a key, and one copy of each position will do.
    found = found[np.lexsort((positions[found], keys[found]))]
    keys, positions = keys[found], positions[found]
    new = np.ones(len(found), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1])
    return pa.Table.from_batches([found_rows(keys[new], positions[new])])


def repeated_windows(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     width: int = WIDTH, log_cells: int = LOG_CELLS) -> DataFrame:
    """Packed start positions (in words) of every window that occurs more than once."""
    texts = keyed(df, id_column, text_column)
    sketch = repeat_sketch(texts, _window_hashes(width), log_cells)
    buckets = 2 * shuffle_partitions(df)
    return (texts.mapInArrow(_candidates(width, sketch, buckets), _PACKED)
            .groupBy("bucket").applyInArrow(_exact, FOUND_SCHEMA))


def remove_repeated_windows(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = WIDTH, log_cells: int = LOG_CELLS) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row of ``df``.

    ``kept_text`` joins the remaining words by one blank.  A null, empty or
    short text keeps all its words.  Repeated rows are repeats of each other.
    Columns of ``df`` with one of the three names are replaced.
    """
    def cut(text: bytes, starts: np.ndarray) -> tuple[int, int, bytes]:
        words = text.split()
        if not len(starts):
            return len(words), 0, b" ".join(words)
        starts = starts.astype(np.int64)
        gone = covered(starts, starts + width, len(words))
        return len(words), int(gone.sum()), b" ".join(compress(words, ~gone))

    return cut_repeats(df, repeated_windows(df, id_column, text_column, width, log_cells),
                       id_column, text_column, cut, "n_words long, n_removed long, kept_text string")


def repeated_window_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document, as counts and a digest of the kept text."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_windows(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
