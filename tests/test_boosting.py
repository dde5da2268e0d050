"""Boosted trees for several classes, and the models that are fitted side by side with them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.operators import boosting
from touchline.operators.gold import MATCH_FEATURES
from touchline.operators.models import BoostParams
from touchline.plans import training

SMALL = BoostParams(rounds=30, max_depth=3, learning_rate=0.3, min_rows_per_leaf=3)


def _points(n: int, seed: int = 0, without_first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The class depends on two of four features; the last one is constant.

    None of the first ``without_first`` rows is of the first class.
    """
    x = np.random.default_rng(seed).normal(size=(n, 4)).round(1)
    x[:, 3] = 7
    x[:without_first, 0] = np.abs(x[:without_first, 0]) + 0.4
    return x, (x[:, 0] > 0.3).astype(int) + ((x[:, 0] > 0.3) & (x[:, 1] > 0))


def _route(tree: dict, x: np.ndarray, classes: int) -> np.ndarray:
    """Leaf values of one round, row by row and node by node."""
    feature, threshold, leaf = (np.reshape(tree[k], (classes, -1)) for k in ("feature", "threshold", "leaf"))
    out = np.zeros((len(x), classes))
    for i, row in enumerate(x):
        for c in range(classes):
            node = 0
            while node < feature.shape[1]:
                node = 2 * node + (2 if row[feature[c, node]] > threshold[c, node] else 1)
            out[i, c] = leaf[c, node - feature.shape[1]]
    return out


def test_trees_learn_and_score_as_a_plain_walk_does():
    x, y = _points(400)
    rows = boosting.fit_trees(x, y, np.ones(len(x)), np.zeros(len(x), bool), 3, SMALL, 50).to_dict("records")
    trees = boosting.Trees.from_rows(rows, 3)
    new, truth = _points(60, seed=1)
    scores = np.exp(sum(_route(r, new, 3) for r in rows))
    found = trees.probabilities(new)
    assert np.allclose(found, scores / scores.sum(axis=1, keepdims=True))
    assert (found.argmax(axis=1) == truth).mean() > 0.95
    assert len(rows) == SMALL.rounds and trees.gain[3] == 0 < trees.gain[2] < trees.gain[1] < trees.gain[0]


def test_first_split_is_the_best_one():
    x, y = _points(200)
    y = np.minimum(y, 1)
    stump = BoostParams(rounds=1, max_depth=1, learning_rate=1, subsample=1, feature_fraction=1, min_rows_per_leaf=5)
    tree = boosting.fit_trees(x, y, np.ones(len(x)), np.zeros(len(x), bool), 2, stump, 1).iloc[0]
    p = y.mean()

    def gain(f: int, cut: float) -> float:
        right = x[:, f] > cut
        if min(right.sum(), (~right).sum()) < 5:
            return 0.0
        return sum((p - y)[side].sum() ** 2 / (2 * p * (1 - p) * side.sum() + boosting.RIDGE) for side in (right, ~right))

    best = max(((gain(f, cut), f, cut) for f in range(4) for cut in np.unique(x[:, f])))
    chosen = gain(tree["feature"][1], tree["threshold"][1])
    assert tree["feature"][1] == best[1] == 0 and chosen >= 0.97 * best[0]


def test_boosting_stops_by_rows_that_are_only_watched():
    x, y = _points(300)
    y = np.random.default_rng(5).permutation(y)  # nothing to learn
    watched = np.arange(300) % 5 == 0
    found = boosting.fit_trees(x, y, np.ones(300), watched, 3, BoostParams(rounds=200, learning_rate=0.3), 10)
    assert len(found) < 60
    y[watched] = (y[watched] + 1) % 3
    other = boosting.fit_trees(x, y, np.ones(300), watched, 3, BoostParams(rounds=200, learning_rate=0.3), 10)
    same = min(len(found), len(other))
    assert np.array_equal(np.stack(found["leaf"][:same]), np.stack(other["leaf"][:same]))


@pytest.fixture(scope="module")
def editions(spark):
    x, y = _points(360, seed=3, without_first=90)
    rows = [(f"m{k:03}", [2010, 2014, 2018, 2022][k // 90], int(y[k]), *map(float, x[k, :3]))
            for k in range(360)]
    rows[-1] = (*rows[-1][:2], None, *rows[-1][3:])
    return spark.createDataFrame(rows, "match_id string, year bigint, class_index bigint, "
                                       + ", ".join(f"{f} double" for f in MATCH_FEATURES[:3]))


def test_backtest_learns_from_earlier_editions_only(editions):
    got = {r["year"]: r for r in training.backtest_outcome_model(editions, SMALL, 5).collect()}
    assert {y: (r["train_rows"], r["test_rows"]) for y, r in got.items()} == {2014: (90, 90), 2018: (180, 90), 2022: (270, 90)}
    # The first edition has no match with the first outcome.
    assert got[2014]["accuracy"] is None and got[2014]["log_loss"] is None and got[2014]["base_accuracy"] is not None
    for year in (2018, 2022):
        assert got[year]["accuracy"] > 0.85 > got[year]["base_accuracy"] and got[year]["log_loss"] < got[year]["base_log_loss"]
    shares = editions.filter("year < 2018").groupBy("class_index").count().collect()
    share = {r["class_index"]: r["count"] / 180 for r in shares}
    truth = [r["class_index"] for r in editions.filter("year = 2018").collect()]
    assert got[2018]["base_log_loss"] == pytest.approx(-np.mean([np.log(share[t]) for t in truth]), abs=1e-4)
    assert got[2018]["base_accuracy"] == pytest.approx(np.mean([t == max(share, key=share.get) for t in truth]), abs=1e-4)


def test_results_of_an_edition_never_reach_its_model(editions):
    changed = editions.withColumn("class_index", F.when(F.col("year") >= 2018, 2 - F.col("class_index")).otherwise(F.col("class_index")))
    (before, _), (after, _) = (training.edition_models(rows, SMALL, 5) for rows in (editions, changed))
    assert set(before) == set(after) == {"2018", "2022"}
    assert np.array_equal(before["2018"].leaf, after["2018"].leaf)
    assert np.array_equal(before["2018"].threshold, after["2018"].threshold)
    assert not np.array_equal(before["2022"].leaf, after["2022"].leaf)


def test_rows_are_scored_by_the_model_that_they_name(editions, spark):
    models, _ = training.edition_models(editions, SMALL, 5)
    named = editions.filter("year >= 2018").withColumn("model", F.col("year").cast("string"))
    rows = boosting.with_probabilities(named, models, MATCH_FEATURES, training.OUTCOME_CLASSES).collect()
    assert len(rows) == 180
    for r in rows[::20]:
        x = np.array([[r[f] for f in MATCH_FEATURES]])
        want = models[r["model"]].probabilities(x)[0]
        assert [r["p_loss"], r["p_draw"], r["p_win"]] == pytest.approx(want.tolist()) and r["predicted_index"] == want.argmax()
    assert boosting.with_probabilities(named.limit(0), models, MATCH_FEATURES, training.OUTCOME_CLASSES).isEmpty()
    assert boosting.fit_models(named.limit(0).withColumn("watched", F.lit(False)), MATCH_FEATURES, 3, SMALL) == {}


def test_undrawn_rows_do_not_shape_a_tree():
    rng = np.random.default_rng(5)
    bins, drawn = rng.integers(0, 20, (400, 3)), rng.random(400) < 0.7
    slopes, curves = (np.where(drawn[:, None], v, 0.0) for v in (rng.normal(size=(400, 2)), rng.random((400, 2))))
    params = BoostParams(max_depth=3, min_rows_per_leaf=5)
    full = boosting._grow(bins, slopes, curves, drawn, np.array([0, 2]), params)
    less = boosting._grow(bins[drawn], slopes[drawn], curves[drawn], drawn[drawn], np.array([0, 2]), params)
    for a, b in zip(full[:4], less[:4]):
        assert np.array_equal(a, b)
    assert np.array_equal(full[4][drawn], less[4])


def test_a_row_may_stand_for_many_alike():
    x = np.array([[a, b] for a in range(6) for b in range(2)], float)
    label, alike = (x[:, 0] + x[:, 1] > 3).astype(int), np.arange(1, 13)
    every = BoostParams(rounds=4, max_depth=2, learning_rate=0.5, subsample=1.0, feature_fraction=1.0)
    short, long = (boosting.fit_trees(x[i], label[i], w, np.zeros(len(i), bool), 1, every, 4, n) for i, w, n in (
        (np.arange(12), alike * 2.0, alike), (np.repeat(np.arange(12), alike), np.full(78, 2.0), np.ones(78))))
    for name in ("feature", "threshold", "leaf"):
        assert np.allclose(np.stack(short[name]), np.stack(long[name]))
    chance = boosting.Trees.from_rows(short.to_dict("records"), 1).probabilities(x)
    assert np.allclose(chance.sum(axis=1), 1) and ((chance[:, 1] > 0.5) == label).all()


def test_a_round_draws_its_share_of_alike_rows(monkeypatch):
    drawn, grow = [], boosting._grow
    monkeypatch.setattr(boosting, "_grow", lambda bins, slopes, curves, *rest: drawn.append(curves.sum(axis=1)) or grow(
        bins, slopes, curves, *rest))
    x, alike = np.array([[0.0], [1.0]]), np.array([1000, 1000])
    boosting.fit_trees(x, np.array([0, 1]), alike * 1.0, np.zeros(2, bool), 1, BoostParams(rounds=1, subsample=0.8), 1, alike)
    assert drawn[0] / 0.25 == pytest.approx([800, 800], abs=1)
