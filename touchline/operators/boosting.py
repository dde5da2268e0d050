"""Boosted trees for several classes, many models side by side.

Match outcomes have three classes and few rows, but cross-validation and
backtests need a model for every fold or edition.  So each model is fitted in a
Spark task of its own, on at most ``FIT_ROWS`` rows; scoring is spread over all
rows.  Each round adds one tree per class, all grown together, and boosting
stops once the rows that are only watched see no more gain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.models import BoostParams, aligned, feature_importances, load_json, save_json

#: Rows that one model learns from; a longer table is thinned to about as many by hash.
FIT_ROWS = 100_000
#: Values that a feature is split at, at most.
CUTS = 63
#: Added to the curvature of every leaf, which keeps small leaves small.
RIDGE = 1.0

TREE_SCHEMA = ("model string, round int, feature array<int>, threshold array<double>, "
               "leaf array<double>, gain array<double>")


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Chances of the classes.  A single score tells the second of two classes from the first."""
    if scores.shape[1] == 1:
        scores = np.pad(scores, ((0, 0), (1, 0)))
    raised = np.exp(scores - scores.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def _grow(bins: np.ndarray, slopes: np.ndarray, curves: np.ndarray, drawn: np.ndarray, features: np.ndarray,
          params: BoostParams) -> tuple[np.ndarray, ...]:
    """One tree per class: (feature, last bin of the left side) of its nodes, gains, leaf values, leaf of each row."""
    classes, rows = slopes.shape[1], np.arange(len(bins))[:, None]
    # Rows that are not drawn have neither slope nor curve.
    shown, parts = np.ascontiguousarray(bins[drawn][:, features].T), (slopes[drawn].ravel(), curves[drawn].ravel(), None)
    node, splits, gains = np.zeros(slopes.shape, np.int64), [], np.zeros(bins.shape[1])
    for level in range(params.max_depth):
        slot, slots = np.arange(classes) * 2 ** level + node, classes * 2 ** level
        # One feature at a time: its sums stay in the processor's cache.
        start = slot[drawn] * (CUTS + 1)
        sums = np.empty((len(parts), slots, len(features), CUTS + 1))
        for j, column in enumerate(shown):
            cell = (start + column[:, None]).ravel()
            for total, p in zip(sums, parts):
                total[:, j] = np.bincount(cell, p, slots * (CUTS + 1)).reshape(slots, -1)
        slope, curve, count = sums.cumsum(axis=3)

        def worth(slope: np.ndarray, curve: np.ndarray) -> np.ndarray:
            return slope ** 2 / (curve + RIDGE)

        gain = worth(slope, curve) + worth(slope[..., -1:] - slope, curve[..., -1:] - curve) - worth(slope, curve)[..., -1:]
        enough = np.minimum(count, count[..., -1:] - count) >= params.min_rows_per_leaf
        gain = np.where(enough, gain, 0).reshape(len(gain), -1)
        best = gain.argmax(axis=1)
        won = gain[np.arange(len(gain)), best]
        feature = features[best // (CUTS + 1)]
        last = np.where(won > 0, best % (CUTS + 1), CUTS)
        np.add.at(gains, feature, won)
        splits.append((feature.reshape(classes, -1), last.reshape(classes, -1)))
        node = 2 * node + (bins[rows, feature[slot]] > last[slot])
    slot, leaves = np.arange(classes) * 2 ** params.max_depth + node, classes * 2 ** params.max_depth
    slope, curve = (np.bincount(slot.ravel(), p.ravel(), leaves) for p in (slopes, curves))
    feature, last = (np.concatenate(side, axis=1) for side in zip(*splits))
    return feature, last, gains, -params.learning_rate * slope / (curve + RIDGE), slot


def fit_trees(x: np.ndarray, label: np.ndarray, weight: np.ndarray, watched: np.ndarray, classes: int,
              params: BoostParams, patience: int, alike: np.ndarray | None = None) -> pd.DataFrame:
    """The rounds of one model, as rows of ``TREE_SCHEMA``, up to the best on the watched rows.

    Watched rows are never learnt from; without any, all rounds are kept.  With
    ``classes`` = 1, one tree a round tells label 1 from label 0.

    ``alike`` says how many equal rows each row stands for: a round draws its
    share of them.  Such rows have few values a feature, and may be split at each.
    """
    rng = np.random.default_rng(params.seed)
    watched = watched & (~watched).any()
    learnt = np.where(watched, 0.0, weight)
    if alike is None:
        alike = np.ones(len(x))
        cuts = [np.unique(np.quantile(column[~watched], np.linspace(0, 1, CUTS + 2)[1:-1], method="lower")) for column in x.T]
    else:
        cuts = [np.unique(column)[:-1] for column in x.T]
    bins = np.stack([np.searchsorted(c, column).astype(np.uint8) for c, column in zip(cuts, x.T)], axis=1)
    edges = np.stack([np.pad(c, (0, CUTS + 1 - len(c)), constant_values=np.inf) for c in cuts])
    truth = np.eye(max(classes, 2))[label]
    share = (truth * learnt[:, None]).sum(axis=0) / learnt.sum()
    base = np.log(np.maximum(share, 1e-6))
    if classes == 1:
        base = base[1:] - base[0]
    scores, rounds, best, least = np.tile(base, (len(x), 1)), [], 0, np.inf
    for k in range(params.rounds):
        chance = _softmax(scores)
        part = np.maximum(np.ceil(params.subsample * alike - rng.random(len(x))), 0) / alike
        drawn = ~watched & (part > 0)
        mass = np.where(drawn, learnt * part, 0.0)[:, None]
        features = np.sort(rng.permutation(x.shape[1])[:max(1, round(params.feature_fraction * x.shape[1]))])
        feature, last, gains, leaf, slot = _grow(
            bins, (chance - truth)[:, -classes:] * mass,
            (chance * (1 - chance))[:, -classes:] * mass * classes / max(classes - 1, 1), drawn, features, params)
        scores += leaf[slot]
        # The first trees hold the shares of the classes, too.
        kept = leaf if k else leaf + np.repeat(base, len(leaf) // classes)
        rounds.append((k, feature.ravel(), edges[feature, last].ravel(), kept, gains))
        if watched.any():
            loss = -np.log(np.maximum(_softmax(scores[watched])[truth[watched] > 0], 1e-15)).mean()
            if loss < least:
                best, least = k, loss
            elif k - best >= patience:
                break
    return pd.DataFrame(rounds[:best + 1] if watched.any() else rounds, columns=["round", "feature", "threshold", "leaf", "gain"])


@dataclass
class Trees:
    """The trees of one model: node features and thresholds, leaf values (all by round and class), gains by feature."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence, classes: int) -> Trees:
        rows = sorted(rows, key=lambda r: r["round"])
        shaped = (np.array([r[name] for r in rows]).reshape(len(rows), classes, -1) for name in ("feature", "threshold", "leaf"))
        return cls(*shaped, np.sum([r["gain"] for r in rows], axis=0))

    @classmethod
    def from_lists(cls, lists: dict[str, list]) -> Trees:
        return cls(**{name: np.array(values) for name, values in lists.items()})

    def as_lists(self) -> dict[str, list]:
        return {name: values.tolist() for name, values in vars(self).items()}

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        classes, rows = np.arange(self.leaf.shape[1]), np.arange(len(x))[:, None]
        scores, inner = np.zeros((len(x), len(classes))), self.feature.shape[2]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(scores.shape, np.int64)
            while node.size and node[0, 0] < inner:
                node = 2 * node + 1 + (x[rows, feature[classes, node]] > threshold[classes, node])
            scores += leaf[classes, node - inner]
        return _softmax(scores)


def fit_models(rows: DataFrame, features: Sequence[str], classes: int, params: BoostParams,
               patience: int = 50) -> dict[str, Trees]:
    """One model for every value of the column ``model``, each fitted in a task of its own.

    ``rows`` has ``model``, ``key`` (any id, for thinning), ``class_index``,
    ``weight``, ``watched`` and the features.  Rows without a class are left out.
    """
    rows = rows.filter("class_index is not null")
    counts = {r["model"]: r["count"] for r in rows.groupBy("model").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(v) for m, n in counts.items() for v in (m, FIT_ROWS / n)])[F.col("model")]
    thinned = rows.filter(F.shiftrightunsigned(F.xxhash64(F.lit(params.seed), "key"), 11) / float(1 << 53) < share)
    names = list(features)

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        # The order of rows decides which ones a round draws.
        group = group.sort_values(["key", *names], kind="stable")
        found = fit_trees(group[names].to_numpy(float), group["class_index"].to_numpy(int), group["weight"].to_numpy(float),
                          group["watched"].to_numpy(bool), classes, params, patience)
        return found.assign(model=group["model"].iloc[0])[["model", "round", "feature", "threshold", "leaf", "gain"]]

    found: dict[str, list] = {}
    apart = aligned(thinned, names).repartitionByRange(len(counts), "model")
    for row in apart.groupBy("model").applyInPandas(fit, TREE_SCHEMA).collect():
        found.setdefault(row["model"], []).append(row)
    return {name: Trees.from_rows(trees, classes) for name, trees in found.items()}


def with_probabilities(df: DataFrame, models: dict[str, Trees], features: Sequence[str], classes: Sequence[str],
                       model: Column | str = "model") -> DataFrame:
    """Add ``p_<class>`` and ``predicted_index`` from the model that each row names.

    Features may be absent (0).  Equal chances go to the first class.
    """
    model = F.col(model) if isinstance(model, str) else model

    @F.pandas_udf("array<double>")
    def chances(name: pd.Series, x: pd.Series) -> pd.Series:
        x = np.array(x.tolist(), float).reshape(len(x), -1)
        out = np.zeros((len(x), len(classes)))
        for key in name.unique():
            out[name == key] = models[key].probabilities(x[name == key])
        return pd.Series(list(out))

    ready = aligned(df, features)
    found = ready.withColumn("_p", chances(model, F.array(*features)))
    found = found.select(*ready.columns, *[F.get("_p", F.lit(k)).alias(f"p_{c}") for k, c in enumerate(classes)])
    most = F.greatest(*[F.col(f"p_{c}") for c in classes])
    place = F.array_position(F.array(*[F.col(f"p_{c}") for c in classes]), most)
    return found.withColumn("predicted_index", place - 1)


@dataclass
class OutcomeModel:
    """A fitted model with its ordered features and classes."""

    features: list[str]
    classes: list[str]
    trees: Trees

    @property
    def rounds(self) -> int:
        return len(self.trees.leaf)

    def predict(self, df: DataFrame) -> DataFrame:
        """``df`` with ``p_<class>`` for every class and the predicted class index."""
        return with_probabilities(df, {"": self.trees}, self.features, self.classes, F.lit(""))

    def importances(self) -> list[tuple[str, float]]:
        """(feature, share of all gain in the trees)."""
        return feature_importances(self.trees, self.features)

    def save(self, path: str, metadata: dict) -> None:
        save_json(f"{path}/metadata", dict(metadata, features=self.features, classes=self.classes,
                                           rounds=self.rounds, trees=self.trees.as_lists()))

    @classmethod
    def load(cls, path: str) -> OutcomeModel:
        meta = load_json(f"{path}/metadata")
        return cls(meta["features"], meta["classes"], Trees.from_lists(meta["trees"]))
