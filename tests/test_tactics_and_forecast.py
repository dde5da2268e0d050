"""Influence in passing networks and title odds, against plain computations."""

from __future__ import annotations

import numpy as np
import pytest

from touchline.operators import tactics
from touchline.plans import forecast


def test_influence_is_the_fixed_point_of_passing(spark):
    # Made-up passes: (year, team, passer, receiver, passes, names).
    rows = [(2018, 1, 10, 11, 4, "B", "C"), (2018, 1, 11, 10, 1, "C", "A"), (2018, 1, 10, 12, 2, "B", None),
            (2018, 2, 10, 11, 1, None, "x"), (None, 1, 5, 6, 1, "p", "q")]
    links = spark.createDataFrame(rows, "year bigint, team_id bigint, passer bigint, receiver bigint, passes bigint, "
                                        "passer_name string, receiver_name string")
    got = {(r["year"], r["team_id"], r["player_id"]): r for r in tactics.passing_network(links).collect()}
    assert len(got) == 7
    for year, team in ((2018, 1), (2018, 2), (None, 1)):
        own = {k[2]: r for k, r in got.items() if k[:2] == (year, team)}
        passes = [(r[2], r[3], r[4]) for r in rows if r[:2] == (year, team)]
        x = dict.fromkeys(own, 1 / len(own))
        for _ in range(300):
            resting = sum(v for p, v in x.items() if own[p]["given"] == 0)
            x = {p: 0.15 / len(own) + 0.85 * (resting / len(own) + sum(
                x[a] * n / own[a]["given"] for a, b, n in passes if b == p)) for p in own}
        assert {p: r["influence"] for p, r in own.items()} == pytest.approx(x, rel=1e-6)
        assert sum(r["given"] for r in own.values()) == sum(r["received"] for r in own.values()) == sum(n for *_, n in passes)
    assert {p: got[2018, 1, p]["player"] for p in (10, 11, 12)} == {10: "A", 11: "C", 12: None}


def test_threat_is_the_chance_to_score_before_losing_the_ball(spark):
    # Made-up actions: (player, zone, target, actions, shots, goals); zones 4 and 5 only play to each other.
    rows = [(1, 0, 1, 6, 0, 0), (1, 0, None, 4, 0, 0), (1, 1, 0, 2, 0, 0), (2, 1, 2, 5, 0, 0), (2, 1, None, 3, 1, 1),
            (2, 2, None, 10, 8, 3), (3, 4, 5, 1, 0, 0), (3, 5, 4, 1, 0, 0)]
    moves = spark.createDataFrame([(2018, 7, p, z, t, a, s, g, "P") for p, z, t, a, s, g in rows],
                                  "year bigint, team_id bigint, player_id bigint, zone int, target int, actions bigint, "
                                  "shots bigint, goals bigint, player string")
    v = {r["zone"]: r["threat"] for r in tactics.zone_threat(moves).collect()}
    assert len(v) == 96 and v[2] == pytest.approx(0.3) and v[4] == v[5] == v[9] == 0
    assert v[0] == pytest.approx(0.6 * v[1]) and v[1] == pytest.approx(0.1 + 0.2 * v[0] + 0.5 * v[2])
    got = {r["player_id"]: (r["moves"], r["kept"], r["added"]) for r in tactics.player_threat(moves).collect()}
    assert got[1] == pytest.approx((12, 8, 6 * (v[1] - v[0]) + 2 * (v[0] - v[1])))
    assert got[2] == pytest.approx((9, 5, 5 * (v[2] - v[1]))) and got[3] == (2, 2, 0)
    assert tactics.player_threat(moves.limit(0)).isEmpty()


def test_title_odds_are_near_the_exact_chances(spark):
    strength = {"a": 6.0, "b": 3.0, "c": 1.0}
    rows = [(h, w, 80 * s / (s + t), 20.0, 80 * t / (s + t)) for h, s in strength.items() for w, t in strength.items() if h != w]
    pairs = spark.createDataFrame(rows, "home_team string, away_team string, p_home double, p_draw double, p_away double")
    odds = {r["team"]: r for r in forecast.title_odds(pairs).collect()}
    beats = {(h, w): (p + d / 2) / 100 for h, w, p, d, _ in rows}
    for team in strength:
        x, y = (t for t in strength if t != team)
        # Each team rests with a chance of one third, else it has to win twice.
        title = (beats[x, y] * beats[team, x] + beats[y, x] * beats[team, y]
                 + beats[team, x] * beats[team, y] * 2) / 3
        final = (1 + beats[team, x] + beats[team, y]) / 3
        assert odds[team]["title_pct"] == pytest.approx(100 * title, abs=0.7)
        assert odds[team]["final_pct"] == pytest.approx(100 * final, abs=0.7)
    assert sum(r["title_pct"] for r in odds.values()) == pytest.approx(100)
    assert sum(r["final_pct"] for r in odds.values()) == pytest.approx(200)
    assert {r["team"]: r for r in forecast.title_odds(pairs).collect()} == odds
    assert forecast.title_odds(pairs.limit(0)).isEmpty()


def test_certain_winners_always_win():
    order = np.triu(np.ones((7, 7)), 1)
    titles, finals = forecast.play(order, 500, np.random.default_rng(0))
    assert titles.tolist() == [500, 0, 0, 0, 0, 0, 0] and finals.sum() == 1000 and finals[0] == 500
