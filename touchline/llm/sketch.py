"""Which hashed items of a table occur more than once, in a table of fixed size.

Tasks send the items that they hold as 40-bit numbers, which are counted in 256
slices.  Only those that occur again leave a mark, in two rows of
2**``log_cells`` bits (64 MB in all by default), which is what gets broadcast.
So items that occur once, most of them as a rule, don't crowd the sketch,
however many there are.  Every repeated item is known as such; a few others may
be taken for one, and later exact steps do more work then.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from touchline.llm.storage import bound_batches, shuffle_partitions
from touchline.llm.text import from_planes, mix, planes

LOG_CELLS = 28
ROWS = 2
#: Items are told apart by this many bits, the first of which name the slice.
ITEM_BITS = 40
LOG_SLICES = 8
#: Neighbouring cells that share one entry of the coarse frequency table.
COARSE = 16
_FLUSH_ITEMS = 1_500_000


class RepeatSketch:
    """Answers whether items may occur more than once, and roughly how often."""

    def __init__(self, bits: np.ndarray, coarse: np.ndarray, log_cells: int):
        self.bits, self.coarse, self.log_cells = bits, coarse, log_cells

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        found, numbers = np.ones(len(hashes), bool), _numbers(hashes)
        for row in range(ROWS):
            cell = _cells(numbers, row, self.log_cells)
            found &= (self.bits[row][cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    def frequency(self, hashes: np.ndarray) -> np.ndarray:
        """An upper estimate of each item's count, at most 255."""
        return self.coarse[_cells(_numbers(hashes), 0, self.log_cells) // np.uint64(COARSE)]


def _numbers(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes, 1) >> np.uint64(64 - ITEM_BITS)


def _cells(numbers: np.ndarray, row: int, log_cells: int) -> np.ndarray:
    """The cell of each item in a row; those of a slice lie side by side."""
    if row == 0:
        return numbers >> np.uint64(ITEM_BITS - log_cells)
    wide = log_cells - LOG_SLICES
    return (numbers >> np.uint64(ITEM_BITS - LOG_SLICES) << np.uint64(wide)) | (mix(numbers, row + 1) >> np.uint64(64 - wide))


def _partition_items(hashes_of: Callable[[Iterable[pa.RecordBatch]], Iterator[np.ndarray]]) -> Callable:
    """The distinct items of a partition by slice, with how often they occur there."""
    low = np.uint64(ITEM_BITS - LOG_SLICES)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def flush() -> pa.RecordBatch:
            items = _numbers(np.concatenate(held))
            held.clear()
            items.sort()
            at = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
            times = np.minimum(np.diff(at, append=len(items)), 255).astype(np.uint8)
            items = items[at]
            cuts = np.searchsorted(items >> low, np.arange((1 << LOG_SLICES) + 1))
            items = items.astype(np.uint32)
            some = np.flatnonzero(np.diff(cuts))
            return pa.record_batch([
                pa.array(some, pa.int32()),
                pa.array([planes(np.diff(items[cuts[k]:cuts[k + 1]], prepend=np.uint32(0))) for k in some], pa.binary()),
                pa.array([times[cuts[k]:cuts[k + 1]].tobytes() for k in some], pa.binary())], ["slice", "items", "counts"])

        for hashes in hashes_of(batches):
            held.append(hashes)
            count += len(hashes)
            if count >= _FLUSH_ITEMS:
                yield flush()
                count = 0
        if count:
            yield flush()

    return run


def _marked(log_cells: int) -> Callable:
    """The cells of each slice's repeated items; the rows of a slice follow each other."""
    wide = 1 << (log_cells - LOG_SLICES)

    def marks(k: int, items: list[np.ndarray], counts: list[np.ndarray]) -> pa.RecordBatch:
        items, counts = np.concatenate(items), np.concatenate(counts)
        order = np.argsort(items, kind="stable")
        items, counts = items[order], counts[order]
        at = np.flatnonzero(np.concatenate([[True], items[1:] != items[:-1]]))
        counts = np.add.reduceat(counts, at, dtype=np.int64)
        again = counts > 1
        numbers = items[at][again].astype(np.uint64) | np.uint64(k << (ITEM_BITS - LOG_SLICES))
        often = np.zeros(wide, np.uint8)
        bits = []
        for row in range(ROWS):
            cells = (_cells(numbers, row, log_cells) - np.uint64(k * wide)).astype(np.int64)
            own = np.zeros(wide, bool)
            own[cells] = True
            bits.append(np.packbits(own, bitorder="little").tobytes())
            if row == 0:
                np.maximum.at(often, cells, np.minimum(counts[again], 255).astype(np.uint8))
        return pa.record_batch([
            pa.array([k], pa.int32()), pa.array([b"".join(bits)], pa.binary()),
            pa.array([often.reshape(-1, COARSE).max(axis=1).tobytes()], pa.binary())], ["slice", "bits", "coarse"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, items, counts = None, [], []
        for batch in batches:
            for k, own, times in zip(*(batch[c] for c in ("slice", "items", "counts"))):
                if k.as_py() != last and items:
                    yield marks(last, items, counts)
                    items, counts = [], []
                last = k.as_py()
                items.append(np.cumsum(from_planes(own.as_buffer(), np.uint32), dtype=np.uint32))
                counts.append(np.frombuffer(times.as_buffer(), np.uint8).copy())
        if items:
            yield marks(last, items, counts)

    return run


def repeat_sketch(df: DataFrame, hashes_of: Callable, log_cells: int = LOG_CELLS) -> Broadcast:
    """Sketch the items that ``hashes_of`` yields for each partition of ``df``.

    ``hashes_of`` takes the Arrow batches of a partition and yields arrays of
    64-bit item hashes.  Returns a broadcast :class:`RepeatSketch`.
    """
    bound_batches(df.sparkSession)
    parts = (df.mapInArrow(_partition_items(hashes_of), "slice int, items binary, counts binary")
             .repartition(min(shuffle_partitions(df), 1 << LOG_SLICES), "slice").sortWithinPartitions("slice")
             .mapInArrow(_marked(log_cells), "slice int, bits binary, coarse binary"))
    bits = np.zeros((ROWS, 1 << (log_cells - 3)), np.uint8)
    coarse = np.zeros((1 << log_cells) // COARSE, np.uint8)
    own = often = None
    wide, rough = 1 << (log_cells - LOG_SLICES - 3), (1 << (log_cells - LOG_SLICES)) // COARSE
    table = parts.toArrow()  # at most 256 rows of fixed size
    for k, own, often in zip(*(table[c] for c in ("slice", "bits", "coarse"))):
        k = k.as_py()
        bits[:, k * wide:(k + 1) * wide] = np.frombuffer(own.as_buffer(), np.uint8).reshape(ROWS, wide)
        coarse[k * rough:(k + 1) * rough] = np.frombuffer(often.as_buffer(), np.uint8)
    del table, own, often
    pa.default_memory_pool().release_unused()
    return df.sparkSession.sparkContext.broadcast(RepeatSketch(bits, coarse, log_cells))
