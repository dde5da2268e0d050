"""Removal of byte strings that repeat anywhere in a corpus, by suffix sorting.

Every byte covered by a ``width``-byte string that also starts anywhere else
is removed.  Strings never cross texts and are judged on the input.

Each window of ``width`` bytes is owned by its anchor, the 32-byte gram in it
with the smallest hash (the leftmost on ties).  Equal windows have the same
anchor at the same distance, so only the surroundings of anchors that recur
need comparing:

1. A sketch of repeated anchors, each with 84 bytes to one side (a window
   always holds one of the two), lets through those that may recur.
2. The surroundings of these anchors are shuffled by anchor and laid out as
   short aligned strings.  Their collection is suffix-sorted column by column
   from the right: each round inserts one symbol of every string, which gives
   the next column of the Burrows-Wheeler transform, and updates the common
   prefixes of neighbours.  Neighbours that share ``width`` bytes are repeats.
3. Ranges of repeated windows return to their texts and are cut out.

Equal surroundings within one task are settled there and leave it once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.sketch import repeat_sketch
from touchline.llm.spans import FOUND_SCHEMA, KEY, covered, cut_repeats, found_rows, keyed
from touchline.llm.storage import shuffle_partitions
from touchline.llm.text import (
    binary_rows, byte_sums, mix, sliding_minimum, span_hashes, text_bytes, text_chunks, window_starts)

#: Bytes in a repeated string.
WIDTH = 200
#: Bytes in an anchor.
GRAM = 32
#: Size of the sketch; anchors are about a hundredth of all bytes.
LOG_CELLS = 27
_FLUSH_BYTES = 12 << 20
_PACKED = "bucket int, numbers binary, data binary"
#: One string of the collection: text key, first window, anchor distance,
#: number of windows, and how the row is to be read.
_SEGMENT = np.dtype([("key", "<i8"), ("start", "<u4"), ("count", "<u4"),
                     ("before", "<u2"), ("kind", "<u2")])
_ONCE, _TWICE, _SETTLED = 0, 1, 2
_PAD = 0xFF  # never occurs in UTF-8


def anchored_windows(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first start, count, anchor, prefix sums of the bytes."""
    starts = window_starts(offsets, width)
    sums = byte_sums(data)
    if not len(starts):
        return starts, starts, starts, sums
    places = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(sums, places, places + GRAM)
    grams = grams & np.uint64(0xFFFFFFFF00000000) | places.astype(np.uint64)
    anchors = sliding_minimum(grams, width - GRAM + 1)[starts] & np.uint64(0xFFFFFFFF)
    anchors = anchors.astype(np.int64)
    cuts = np.flatnonzero(np.concatenate(
        [[True], (anchors[1:] != anchors[:-1]) | (np.diff(starts) != 1)]))
    return starts[cuts], np.diff(cuts, append=len(starts)), anchors[cuts], sums


def _sides(sums: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, width: int) -> list[tuple]:
    """Hashes of each anchor with its left and with its right side, where the text has them."""
    side = (width - GRAM) // 2
    row = np.searchsorted(offsets, anchors, "right") - 1
    out = []
    for begin, end in ((anchors - side, anchors + GRAM), (anchors, anchors + GRAM + side)):
        whole = (begin >= offsets[row]) & (end <= offsets[row + 1])
        out.append((whole, span_hashes(sums, begin[whole], end[whole])))
    return out


def _anchor_hashes(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in text_chunks(batches, "_text"):
            data, offsets = text_bytes(batch["_text"])
            _, _, anchors, sums = anchored_windows(data, offsets, width)
            for _, hashes in _sides(sums, offsets, anchors, width) if len(anchors) else ():
                yield hashes

    return run


def _gather(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of the spans, one after the other."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return data[np.arange(sizes.sum()) + np.repeat(shift, sizes)]


def _segments(width: int, sketch, buckets: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            rows, content, bucket, data = (np.concatenate(x) for x in zip(*held))
            sizes = rows["count"].astype(np.int64) + width - 1
            places = np.cumsum(sizes) - sizes
            _, first, back, times = np.unique(content, return_index=True, return_inverse=True,
                                              return_counts=True)
            rows["kind"] = np.where(times[back] == 1, _ONCE, _SETTLED)
            rows["kind"][first[times > 1]] = _TWICE
            settled = rows["kind"] == _SETTLED
            bucket = np.where(settled, (rows["start"] // 64 + rows["key"] % buckets) % buckets, bucket)
            order = np.argsort(bucket, kind="stable")
            sent = order[~settled[order]]
            lengths = np.bincount(bucket[sent], weights=sizes[sent], minlength=buckets).astype(np.int64)
            counts = np.bincount(bucket, minlength=buckets)
            return pa.record_batch([
                pa.array(np.arange(buckets, dtype=np.int32)), binary_rows(rows[order], counts),
                binary_rows(_gather(data, places[sent], sizes[sent]), lengths)],
                ["bucket", "numbers", "data"]).filter(pa.array(counts > 0))

        for batch in text_chunks(batches, "_text"):
            data, offsets = text_bytes(batch["_text"])
            starts, counts, anchors, sums = anchored_windows(data, offsets, width)
            if not len(starts):
                continue
            recurs = np.zeros(len(starts), bool)
            for whole, hashes in _sides(sums, offsets, anchors, width):
                recurs[np.flatnonzero(whole)[sketch.value.maybe_repeated(hashes)]] = True
            starts, counts, anchors = starts[recurs], counts[recurs], anchors[recurs]
            row = np.searchsorted(offsets, starts, "right") - 1
            made = np.zeros(len(starts), _SEGMENT)
            made["key"] = np.asarray(batch[KEY], dtype=np.int64)[row]
            made["start"], made["count"], made["before"] = starts - offsets[row], counts, anchors - starts
            grams = span_hashes(sums, anchors, anchors + GRAM)
            sizes = counts + width - 1
            content = mix(span_hashes(sums, starts, starts + sizes) + made["before"])
            held.append((made, content, (mix(grams, 7) % np.uint64(buckets)).astype(np.int64),
                         _gather(data, starts, sizes)))
            size += int(sizes.sum())
            if size >= _FLUSH_BYTES:
                yield flush()
                held.clear()
                size = 0
        if size:
            yield flush()

    return run


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Smallest of values[first..last] for each pair, from minima over powers of two."""
    level = np.frexp((last - first + 1).astype(np.float32))[1] - 1
    out = np.empty(len(first), values.dtype)
    for k in range(int(level.max(initial=0)) + 1):
        if k:
            values = np.minimum(values[:-(1 << k - 1)], values[1 << k - 1:])
        own = np.flatnonzero(level == k)
        out[own] = np.minimum(values[first[own]], values[last[own] - (1 << k) + 1])
    return out


def repeated_columns(columns: np.ndarray, width: int, last_start: int) -> Iterator[tuple[int, np.ndarray]]:
    """Suffix-sort aligned strings, given as one row per column, from the right.

    Yields, for every column up to ``last_start``, the strings whose next
    ``width`` symbols some other string shares in the same columns.
    """
    order = np.arange(columns.shape[1])
    common = np.zeros(columns.shape[1], np.int16)
    for place in range(len(columns) - 1, -1, -1):
        symbols = columns[place][order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        fresh = np.zeros_like(common)
        if len(same):
            fresh[same] = _range_minimum(common, moved[same - 1] + 1, moved[same]) + 1
        order, common = order[moved], fresh
        if place <= last_start:
            hits = np.flatnonzero(common >= width)
            yield place, np.unique(np.concatenate([order[hits], order[hits - 1]]))


def _sorted_repeats(width: int):
    reach = width - GRAM

    def run(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(x.as_buffer(), _SEGMENT) for x in table["numbers"]]
        data = np.concatenate([np.frombuffer(x.as_buffer(), np.uint8) for x in table["data"]])
        rows = np.concatenate(rows)
        known = rows[rows["kind"] != _ONCE]
        keys, starts, counts = [known["key"]], [known["start"]], [known["count"]]
        rows = rows[rows["kind"] != _SETTLED]
        if len(rows) > 1:
            sizes = rows["count"].astype(np.int64) + width - 1
            first = reach - rows["before"].astype(np.int64)
            columns = np.full((reach + width, len(rows)), _PAD, np.uint8)
            for k, (a, n, text) in enumerate(zip(first, sizes, np.split(data, np.cumsum(sizes)[:-1]))):
                columns[a:a + n, k] = text
            last = first + rows["count"] - 1
            for place, hits in repeated_columns(columns, width, reach):
                hits = hits[(first[hits] <= place) & (place <= last[hits])]
                keys.append(rows["key"][hits])
                starts.append((rows["start"][hits] + (place - first[hits])).astype(np.uint32))
                counts.append(np.ones(len(hits), np.uint32))
        keys, starts, counts = map(np.concatenate, (keys, starts, counts))
        order = np.lexsort((starts, keys))
        keys, starts, ends = keys[order], starts[order].astype(np.int64), (starts + counts)[order].astype(np.int64)
        # Ranges that touch become one.
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (starts[1:] > ends[:-1])]) if len(keys) else np.zeros(0, bool)
        cuts = np.flatnonzero(new)
        ends = np.maximum.reduceat(ends, cuts) if len(cuts) else ends
        ranges = starts[cuts].astype(np.uint64) << np.uint64(32) | (ends - starts[cuts]).astype(np.uint64)
        return pa.Table.from_batches([found_rows(keys[cuts], ranges)])

    return run


def repeated_strings(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     width: int = WIDTH, log_cells: int = LOG_CELLS) -> DataFrame:
    """Packed ranges (first byte, number of windows) of the repeated ``width``-byte strings."""
    texts = keyed(df, id_column, text_column)
    sketch = repeat_sketch(texts, _anchor_hashes(width), log_cells)
    return (texts.mapInArrow(_segments(width, sketch, 2 * shuffle_partitions(df)), _PACKED)
            .groupBy("bucket").applyInArrow(_sorted_repeats(width), FOUND_SCHEMA))


def remove_repeated_strings(df: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = WIDTH, log_cells: int = LOG_CELLS) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` to every row of ``df``.

    ``kept_bytes`` is binary, since a cut may fall inside a character.  A null,
    empty or short text keeps all its bytes.  Repeated rows are repeats of each
    other.  Columns of ``df`` with one of the four names are replaced.
    """
    def cut(text: bytes, ranges: np.ndarray) -> tuple[int, int, int, bytes]:
        if not len(ranges):
            return len(text), 0, 0, text
        starts = (ranges >> np.uint64(32)).astype(np.int64)
        ends = starts + (ranges & np.uint64(0xFFFFFFFF)).astype(np.int64) + width - 1
        gone = covered(starts, ends, len(text))
        spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
        return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()

    return cut_repeats(df, repeated_strings(df, id_column, text_column, width, log_cells),
                       id_column, text_column, cut,
                       "n_bytes long, n_removed long, n_spans long, kept_bytes binary", np.uint64)


def repeated_string_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document, as counts and a digest of the kept bytes."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return remove_repeated_strings(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
