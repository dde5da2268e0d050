"""Vectorised tokenising and hashing of Arrow text columns.

A word is a maximal run of bytes other than blank, tab, newline, vertical tab,
form feed and carriage return.  Hashes are 64-bit polynomial sums over random
byte values, so the hash of any span is one subtraction of prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; bounds the memory of a task, not the text length.
CHUNK_BYTES = 1 << 20

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(n: int, which: str) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    if len(_powers[which]) < n:
        base = _BASE if which == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[which] = np.cumprod(steps, dtype=np.uint64)
    return _powers[which][:n]


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 1) % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches that hold about ``limit`` bytes of ``column`` each.

    A longer text forms a slice of its own, in full.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and where each row starts (null: empty)."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, places, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(len(values) + 1, "up")[:-1], out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Position-independent hashes of the spans [start, end) of the summed values."""
    return mix((sums[ends] - sums[starts]) * _power(len(sums), "down")[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word, and the index of each row's first word (one more at the end)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    word = ~_BREAK[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    last = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    begins[first], ends[last] = word[first], word[last]
    starts = np.flatnonzero(begins)
    sums = prefix_sums(_BYTE_VALUES[_LOWER[data] if lower else data])
    return span_hashes(sums, starts, np.flatnonzero(ends) + 1), np.searchsorted(starts, offsets)


def byte_sums(data: np.ndarray) -> np.ndarray:
    return prefix_sums(_BYTE_VALUES[data])


def window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    """Every index at which ``width`` items in a row lie within one row of the table."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    shift = offsets[:-1] - (np.cumsum(counts) - counts)
    return np.arange(counts.sum()) + np.repeat(shift, counts)


def windows(items: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and hash of every run of ``width`` items within one row."""
    starts = window_starts(offsets, width)
    return starts, span_hashes(prefix_sums(items), starts, starts + width)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:len(values) - (width - step)], values[width - step:])


def binary_rows(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A binary column whose rows hold ``counts`` consecutive items of ``values``."""
    ends = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts * values.itemsize, out=ends[1:])
    rows = pa.Array.from_buffers(pa.large_binary(), len(counts), [
        None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(values))])
    return rows.cast(pa.binary())


def planes(values: np.ndarray) -> bytes:
    """The integers byte plane by byte plane, which shuffle compression shrinks well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    raw = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(raw.T).reshape(-1).view(dtype)
