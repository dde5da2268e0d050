"""Boosted-tree models of two classes, for expected goals.

* Trees split a feature at no more than ``BINS`` - 1 values.  Spark counts the
  rows that no split can tell apart, and the trees are grown from these counts
  in one task: the many passes of a fit depend on how many kinds of rows there
  are, not on how many rows, and none of them waits for a Spark job.
* Features are assembled in a stored order; a feature the scoring table
  lacks counts as 0, so a model keeps working on tables with fewer columns.
* Independent fits (folds) are submitted from a small thread pool, so that
  their tasks run side by side.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.layers import read_table, write_table

if TYPE_CHECKING:
    from touchline.operators.boosting import Trees

#: Concurrent fits submitted at once.
FIT_PARALLELISM = 8
#: Values of a feature that trees tell apart; a feature with more is cut at its quantiles.
BINS = 32


@dataclass
class BoostParams:
    """Boosted-tree settings."""

    rounds: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_fraction: float = 0.8
    min_rows_per_leaf: int = 1
    seed: int = 42
    extra: dict = field(default_factory=dict)

    def classifier(self, label: str, weight: str) -> GBTClassifier:
        return GBTClassifier(self, label, weight)


@dataclass
class GBTClassifier:
    """Boosted trees that tell label 1 from label 0."""

    params: BoostParams
    label: str
    weight: str

    def fit(self, kinds: DataFrame) -> Trees:
        """The trees of ``kinds``: features, label, the summed weight and how many ``rows`` are alike."""
        from touchline.operators.boosting import TREE_SCHEMA, Trees, fit_trees

        label, weight, params = self.label, self.weight, self.params
        inputs = [c for c in kinds.columns if c not in (label, weight, "rows")]

        def grow(rows: pd.DataFrame) -> pd.DataFrame:
            # The order of rows decides which ones a round draws.
            rows = rows.sort_values([label, *inputs])
            found = fit_trees(rows[inputs].to_numpy(float), rows[label].to_numpy(int), rows[weight].to_numpy(float),
                              np.zeros(len(rows), bool), 1, params, params.rounds, rows["rows"].to_numpy(float))
            return found.assign(model="")[["model", "round", "feature", "threshold", "leaf", "gain"]]

        return Trees.from_rows(kinds.groupBy().applyInPandas(grow, TREE_SCHEMA).collect(), 1)


def aligned(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The table with every model feature present as a double (absent -> 0)."""
    present = set(df.columns)
    cols = [(F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in present
             else F.lit(0.0)).alias(f) for f in features]
    others = [F.col(c) for c in df.columns if c not in set(features)]
    return df.select(*others, *cols)


def _cuts(rows: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Inner quantiles of every feature that has more than ``BINS`` values."""
    shares = [k / BINS for k in range(1, BINS)]
    found = rows.agg(*[F.struct(F.approx_count_distinct(f).alias("n"), F.percentile_approx(f, shares).alias("cuts"))
                       .alias(f) for f in features]).first()
    cuts = {f: sorted({c for c in found[f]["cuts"] or [] if math.isfinite(c)}) for f in features if found[f]["n"] > BINS}
    return {f: c for f, c in cuts.items() if c}


@dataclass
class TreePipeline:
    """Cuts features into bins, counts rows that are alike, and fits boosted trees on the counts.

    The fitted trees split the features themselves, at the same values.
    """

    features: Sequence[str]
    trees: GBTClassifier

    def fit(self, rows: DataFrame) -> Trees:
        label, weight = self.trees.label, self.trees.weight
        cuts = _cuts(rows, self.features)
        inputs = [f"{f}_bin" if f in cuts else f for f in self.features]
        if cuts:
            rows = Bucketizer(
                splitsArray=[[-math.inf, *c, math.inf] for c in cuts.values()], inputCols=list(cuts),
                outputCols=[f"{f}_bin" for f in cuts], handleInvalid="keep").transform(rows)
        trees = self.trees.fit(rows.groupBy(label, *inputs).agg(F.sum(weight).alias(weight), F.count(F.lit(1)).alias("rows")))
        for place, f in enumerate(self.features):
            if f in cuts:
                # A bin begins with its cut: what lies above bin k is at least cut k.
                below = np.nextafter([*cuts[f], math.inf], -math.inf)
                split = (trees.feature == place) & np.isfinite(trees.threshold)
                trees.threshold[split] = below[trees.threshold[split].astype(int)]
        return trees


def pipeline(features: Sequence[str], gbt: GBTClassifier) -> TreePipeline:
    return TreePipeline(features, gbt)


def fit_weighted(train: DataFrame, features: Sequence[str], params: BoostParams) -> Trees:
    """The model of all rows of ``train``, which has ``label`` and the weight ``w``."""
    rows = aligned(train, features).coalesce(train.sparkSession.sparkContext.defaultParallelism)
    return pipeline(features, params.classifier("label", "w")).fit(rows)


def positive_probability(model: Trees, df: DataFrame, features: Sequence[str],
                         out: str = "p") -> DataFrame:
    """``df`` with the model's probability of the positive class as ``out``."""
    from touchline.operators.boosting import with_probabilities

    ready = aligned(df, features)
    scored = with_probabilities(ready, {"": model}, features, ["negative", "positive"], F.lit(""))
    return scored.select(*ready.columns, F.col("p_positive").alias(out))


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = FIT_PARALLELISM) -> list:
    """Run independent fitting tasks concurrently; results in task order."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]


def feature_importances(model: Trees, features: Sequence[str]) -> list[tuple[str, float]]:
    """(feature, share of all gain in the trees)."""
    total = float(model.gain.sum())
    return [(f, float(v) / total if total > 0 else 0.0) for f, v in zip(features, model.gain)]


def ranked_importances(spark, pairs: list[tuple[str, float]]) -> DataFrame:
    """A (feature, importance, rank) table; rank 1 is the most important, ties by name."""
    ordered = sorted(pairs, key=lambda p: (-p[1], p[0]))
    rows = [(f, imp, i + 1) for i, (f, imp) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank bigint")


# --- small JSON documents on the cluster file system ---------------------------

def save_json(path: str, doc: dict) -> None:
    """Write one JSON document as the next version of the one-row table at ``path``."""
    spark = SparkSession.getActiveSession()
    write_table(spark.createDataFrame([(json.dumps(doc, sort_keys=True),)], "doc string").coalesce(1), path)


def load_json(path: str) -> dict:
    return json.loads(read_table(SparkSession.getActiveSession(), path).first()["doc"])
