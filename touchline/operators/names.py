"""Suggestions for team spellings that no list knows."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.common import checked_broadcast

#: Most letters that may differ between a spelling and the name suggested for it.
MAX_EDITS = 2


def simplify(name: str) -> str:
    """A name without accents, case, or blanks beyond one between words."""
    letters = (c for c in unicodedata.normalize("NFKD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(letters).lower().split())


@F.pandas_udf(T.StringType())
def _simplified(names: pd.Series) -> pd.Series:
    return names.map(simplify)


def suggest_names(spellings: DataFrame, known: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The nearest known name of each spelling, and the edits between their simplified forms.

    ``spellings`` has one row per raw_name, with its occurrences; ``known`` has
    a column name.  Both results are null when more than ``max_edits`` letters
    differ; of equally near names the smallest is taken.

    Only pairs that may be near are compared: cut a known name into one part
    more than there are edits, and at least one part is left as it was,
    moved by no more than the number of edits.
    """
    parts = max_edits + 1
    part = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("part")
    start = F.floor(F.col("part") * F.col("size") / parts).cast("int")
    length = F.floor((F.col("part") + 1) * F.col("size") / parts).cast("int") - start
    names = (known.select("name").distinct().withColumn("known", _simplified("name"))
             .select("*", F.length("known").alias("size"), part)
             .select("*", F.substr("known", start + 1, length).alias("piece")))

    written = F.length("written")
    sizes = F.sequence(F.greatest(written - max_edits, F.lit(0)), written + max_edits)
    pieces = (spellings.select("raw_name").withColumn("written", _simplified("raw_name"))
              .select("*", F.explode(sizes).alias("size")).select("*", part)
              .select("*", F.explode(F.sequence(start - max_edits, start + max_edits)).alias("at"), length.alias("length"))
              .filter((F.col("at") >= 0) & (F.col("at") + F.col("length") <= written))
              .select("raw_name", "written", "size", "part", F.substr("written", F.col("at") + 1, F.col("length")).alias("piece"))
              .distinct())
    edits = F.levenshtein("written", "known", max_edits).cast("bigint")
    nearest = (pieces.join(checked_broadcast(names), ["size", "part", "piece"])
               .select("raw_name", F.struct(edits.alias("edits"), "name").alias("near")).filter("near.edits >= 0")
               .groupBy("raw_name").agg(F.min("near").alias("near")))
    return spellings.join(nearest, "raw_name", "left").select(
        "raw_name", F.col("near.name").alias("suggestion"), "near.edits", "occurrences")
