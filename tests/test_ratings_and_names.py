"""Team strength and name suggestions, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators.names import simplify, suggest_names
from touchline.operators.ratings import team_strength_ratings

MATCHES = "home_team string, away_team string, home_goals bigint, away_goals bigint"


def test_ratings_explain_every_mean_margin(spark):
    rng = np.random.default_rng(3)
    # Made-up results: a chain of forty teams, a busy group of six, a lone pair, and matches that don't count.
    chain = [(f"c{k:02}", f"c{k + 1:02}") for k in range(39)]
    group = [(f"g{a}", f"g{b}") for a, b in rng.integers(0, 6, (200, 2)) if a != b]
    played = [(h, a, *rng.integers(0, 6, 2).tolist()) for h, a in chain + group] + [("A", "B", 3, 1)]
    ignored = [("c00", "g0", None, 1), ("c00", "nan", 1, 0), (None, "g0", 1, 0), ("g1", "g1", 5, 0), ("alone", "alone", 1, 0)]
    got = {r["team"]: r for r in team_strength_ratings(spark.createDataFrame(played + ignored, MATCHES)).collect()}
    assert {t: r["pool"] for t, r in got.items()} == {
        t: {"c": "c00", "g": "g0"}.get(t[0], "A") for h, a, *_ in played for t in (h, a)}
    sides = [(h, a, x - y) for h, a, x, y in played] + [(a, h, y - x) for h, a, x, y in played]
    for team, r in got.items():
        own = [(other, margin) for t, other, margin in sides if t == team]
        assert r["games"] == len(own)
        assert r["avg_margin"] == pytest.approx(np.mean([m for _, m in own]))
        assert r["rating"] == pytest.approx(r["avg_margin"] + np.mean([got[o]["rating"] for o, _ in own]), abs=1e-7)
    for pool in ("A", "c00", "g0"):
        assert np.mean([r["rating"] for r in got.values() if r["pool"] == pool]) == pytest.approx(0, abs=1e-9)
    assert (got["A"]["rating"], got["B"]["rating"]) == pytest.approx((1, -1))
    mirrored = spark.createDataFrame([(a, h, y, x) for h, a, x, y in reversed(played)], MATCHES)
    assert {r["team"]: r["rating"] for r in team_strength_ratings(mirrored).collect()} == pytest.approx(
        {t: r["rating"] for t, r in got.items()}, abs=1e-7)
    assert team_strength_ratings(mirrored.limit(0)).isEmpty()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_are_the_nearest_known_names(spark):
    rng = np.random.default_rng(5)
    known = sorted({"".join(rng.choice(list("abc "), n)) for n in rng.integers(1, 9, 40)} | {"Côte d'Or", "Cote d'Or", "ﬁne"})
    # Made-up spellings: random ones, and known names in other forms.
    spelled = sorted({"".join(rng.choice(list("abcD "), n)) for n in rng.integers(0, 12, 150)}
                     | {"  COTE   D'OR ", "Co\u0302te d'Or", "kote dor", "FINE", "x" * 3000})
    got = suggest_names(spark.createDataFrame([(s, 7) for s in spelled], "raw_name string, occurrences bigint"),
                        spark.createDataFrame([(k,) for k in known + known[:3]], "name string")).collect()
    assert sorted(r["raw_name"] for r in got) == spelled
    for r in got:
        edits, name = min((_edits(simplify(r["raw_name"]), simplify(k)), k) for k in known)
        assert (r["suggestion"], r["edits"]) == ((name, edits) if edits <= 2 else (None, None)), r
        assert r["occurrences"] == 7
    near = {r["raw_name"]: r["suggestion"] for r in got}
    assert near["  COTE   D'OR "] == near["Co\u0302te d'Or"] == "Cote d'Or"
