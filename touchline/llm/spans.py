"""Removing marked positions from texts after a distributed search for repeats.

The searches work on packed positions.  A row is addressed by a 64-bit key of
its id and text, so rows that are equal in both share one entry, which is
right for each of them, and ids may be null or repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.llm.storage import free_name
from touchline.llm.text import binary_rows, text_chunks

KEY = "_text_key"
POSITIONS = "_positions"
FOUND_SCHEMA = f"{KEY} long, {POSITIONS} binary"


def keyed(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The text and the key of each row, for the search."""
    return df.select(F.xxhash64(id_column, text_column).alias(KEY),
                     F.col(text_column).alias("_text"))


def found_rows(keys: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """One row per run of equal keys, with its positions packed as they are."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(cuts, append=len(keys))
    return pa.record_batch([pa.array(keys[cuts]), binary_rows(positions, counts)],
                           [KEY, POSITIONS])


def cut_repeats(df: DataFrame, found: DataFrame, id_column: str, text_column: str,
                cut: Callable[[bytes, np.ndarray], tuple], schema: str,
                dtype: type = np.uint32) -> DataFrame:
    """Apply ``cut(text, positions)`` to every row of ``df``.

    ``found`` holds packed positions per text key.  The result has the columns
    of ``df``, then the fields of ``schema``, whose values ``cut`` returns
    (strings as bytes).
    """
    marks = found.groupBy(KEY).agg(F.collect_list(POSITIONS).alias(POSITIONS))
    fields = [f.strip().split(" ")[0] for f in schema.split(",")]
    clash = set(fields) & set(df.columns)
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c not in clash])
    key, places = free_name(df, KEY), free_name(df, POSITIONS)
    joined = (df.withColumn(key, F.xxhash64(id_column, text_column))
              .join(marks.toDF(key, places), key, "left").drop(key))
    kept = df.columns
    made_fields = StructType.fromDDL(schema).fields
    types = StructType(df.schema.fields + made_fields)
    strings = [f.dataType.simpleString() == "string" for f in made_fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_chunks([whole], text_column):
                texts = batch[text_column].cast(pa.large_binary())
                rows = []
                for text, marked in zip(texts, batch[places]):
                    at = [np.frombuffer(m.as_buffer(), dtype) for m in marked.values] if marked.is_valid else []
                    at = np.concatenate(at) if at else np.zeros(0, dtype)
                    rows.append(cut(text.as_py() or b"", at))
                # A view keeps bytes that are no UTF-8 as they are.
                made = [pa.array(list(column), pa.binary()).view(pa.string()) if string else pa.array(list(column))
                        for string, column in zip(strings, zip(*rows))]
                yield pa.record_batch([batch[c] for c in kept] + made, kept + fields)

    return joined.mapInArrow(run, types)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` items lie in one of the ranges [start, end)."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:-1]) > 0
