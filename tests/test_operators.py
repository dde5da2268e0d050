"""Operators on small hand-built tables, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from touchline.catalog.tables import FootballTables
from touchline.operators import bronze, evaluation, reports, sampling, scan
from touchline.operators.common import keep_first, two_sides, asc, desc
from touchline.sources import payloads
from touchline.sources.raw import FEED_MATCHES, MATCH_EVENTS


# --- running totals ---------------------------------------------------------------

def test_running_totals_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    # One group holds most rows, as a skewed key would; a null group too.
    rows = [("hot", i, rng.randint(-5, 9)) for i in range(400)]
    rows += [("cold", i, rng.randint(0, 3)) for i in range(17)]
    rows += [(None, i, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, t int, v int")
    out = scan.running_totals(df, ["g"], [F.col("t")], {"before": F.col("v")}, slices=8)
    got = {(r["g"], r["t"]): r["before"] for r in out.collect()}
    expected = {}
    for g in ("hot", "cold", None):
        acc = 0
        for _, t, v in sorted((r for r in rows if r[0] == g), key=lambda r: r[1]):
            expected[(g, t)] = acc
            acc += v
    assert got == expected


def test_global_positions_number_every_row_once(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"))
    out = scan.global_positions(df, [F.col("k")], slices=6).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 1001))
    assert all(r["position"] == r["k"] + 1 for r in out)


# --- keep_first / two_sides --------------------------------------------------------

def test_keep_first_takes_smallest_order_with_nulls_last(spark):
    rows = [(1, None, "a"), (1, 5, "b"), (1, 3, "c"), (1, 3, "c"),
            (2, None, "x"), (2, None, "w"), (3, 1, None)]
    df = spark.createDataFrame(rows, "k int, o int, v string")
    got = {r["k"]: (r["o"], r["v"]) for r in keep_first(df, ["k"], asc("o")).collect()}
    assert got == {1: (3, "c"), 2: (None, "w"), 3: (1, None)}
    latest = {r["k"]: r["o"] for r in keep_first(df, ["k"], desc("o")).collect()}
    assert latest == {1: 5, 2: None, 3: 1}


def test_two_sides_emits_home_then_away(spark):
    df = spark.createDataFrame([("m1", "A", "B", 2, 1)], "id string, h string, a string, hg int, ag int")
    out = two_sides(df, ["id"], {"team": F.col("h"), "gf": F.col("hg")},
                    {"team": F.col("a"), "gf": F.col("ag")}).collect()
    assert [(r["id"], r["team"], r["gf"]) for r in out] == [("m1", "A", 2), ("m1", "B", 1)]


# --- AUC ---------------------------------------------------------------------------

def _pair_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_exact_auc_equals_pairwise_count_with_ties_and_groups(spark):
    rng = random.Random(3)
    rows = []
    for g in (1, 2, 3):
        for _ in range(150):
            s = round(rng.random(), 2)  # coarse scores: many ties
            rows.append((g, s, int(rng.random() < s)))
    rows.append((4, 0.5, 1))  # a group with no negatives
    rows.append((1, None, 1))  # unscored rows are skipped
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r["g"]: r["auc"] for r in evaluation.roc_auc(df, "s", "y", "g").collect()}
    scored = [r for r in rows if r[1] is not None]
    for g in (1, 2, 3, 4):
        sub = [r for r in scored if r[0] == g]
        exp = _pair_auc([r[1] for r in sub], [r[2] for r in sub])
        assert (got[g] is None) if exp is None else got[g] == pytest.approx(exp, abs=1e-12)
    overall = _pair_auc([r[1] for r in scored], [r[2] for r in scored])
    assert got[None] == pytest.approx(overall, abs=1e-12)


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(11)
    rows = [(rng.random(), 0) for _ in range(500)] + [(rng.random() ** 0.5, 1) for _ in range(200)]
    df = spark.createDataFrame(rows, "s double, y int")
    exact = evaluation.roc_auc(df, "s", "y").first()["auc"]
    approx = evaluation.approx_roc_auc(df, "s", "y").first()["auc"]
    assert abs(exact - approx) < 1e-3


def test_binary_metrics_brier_and_log_loss(spark):
    rows = [(0.9, 1), (0.2, 0), (0.6, 0), (0.6, 1), (1.0, 1), (0.0, 0)]
    m = evaluation.binary_metrics(spark.createDataFrame(rows, "p double, y int"), "p", "y").first()
    brier = sum((p - y) ** 2 for p, y in rows) / len(rows)
    eps = 1e-15
    ll = -sum(y * math.log(min(max(p, eps), 1 - eps)) + (1 - y) * math.log(1 - min(max(p, eps), 1 - eps))
              for p, y in rows) / len(rows)
    assert m["brier"] == round(brier, 4)
    assert m["log_loss"] == pytest.approx(round(ll, 4), abs=1e-4)
    assert m["auc"] == round(_pair_auc(*zip(*rows)), 4)


# --- stratified sampling ------------------------------------------------------------

def test_stratified_split_keeps_class_shares_and_is_repeatable(spark):
    rows = [(f"k{i}", 0 if i % 10 else 1) for i in range(523)]
    df = spark.createDataFrame(rows, "key string, label int")
    a = {r["key"]: r["split"] for r in sampling.stratified_split(df, "key", "label").collect()}
    b = {r["key"]: r["split"] for r in sampling.stratified_split(df.repartition(7), "key", "label").collect()}
    assert a == b and len(a) == len(rows)
    n_test = sum(1 for v in a.values() if v == "test")
    assert n_test == math.ceil(len(rows) / 5)
    for label in (0, 1):
        n_c = sum(1 for _, y in rows if y == label)
        t_c = sum(1 for k, y in rows if y == label and a[k] == "test")
        assert n_c // 5 <= t_c <= n_c // 5 + 1


def test_stratified_folds_balance_every_class(spark):
    rows = [(f"k{i}", i % 3) for i in range(301)]
    df = spark.createDataFrame(rows, "key string, label int")
    folds = {r["key"]: r["fold"] for r in sampling.stratified_folds(df, "key", "label").collect()}
    assert set(folds.values()) == {1, 2, 3, 4, 5}
    for label in range(3):
        sizes = [sum(1 for k, y in rows if y == label and folds[k] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


# --- API envelopes -------------------------------------------------------------------

def test_envelopes_reject_bad_json_and_reported_errors(spark):
    # Made-up API bodies for the test, including a truncated one.
    bodies = [
        ("ok", json.dumps({"errors": [], "response": [{"a": 1}, {"a": 2}]})),
        ("empty_errors_obj", json.dumps({"errors": {}, "response": [{"a": 3}]})),
        ("null_errors", json.dumps({"errors": None, "response": None})),
        ("no_errors", json.dumps({"response": [{"a": 4}]})),
        ("errors", json.dumps({"errors": {"token": "bad"}, "response": [{"a": 5}]})),
        ("broken", '{"errors": [], "response": [{"a": 6}'),
    ]
    df = spark.createDataFrame(
        [(p, "2026-01-01 00:00:00", "fixtures", b) for p, b in bodies],
        "path string, landed_at string, kind string, body string").withColumn(
        "landed_at", F.to_timestamp("landed_at"))
    out = payloads.unwrap_envelopes(df).collect()
    items = sorted((r["path"], r["pos"], json.loads(r["item"])["a"]) for r in out if r["item"])
    assert items == [("empty_errors_obj", 0, 3), ("no_errors", 0, 4), ("ok", 0, 1), ("ok", 1, 2)]
    rejected = {r["path"]: r["reject_reason"] for r in out if r["reject_reason"]}
    assert rejected == {"errors": "errors", "broken": "invalid_json"}


def test_json_structure_profile_paths_and_types(spark):
    # Made-up bodies for the test.
    bodies = [json.dumps({"errors": [], "response": [{"id": 1, "tags": ["x", "y"]}]}),
              json.dumps({"errors": [], "response": []}),
              "not json"]
    df = spark.createDataFrame([("fixtures", b) for b in bodies], "kind string, body string")
    got = {(r["path"], r["json_type"]): (r["occurrences"], r["max_array_length"])
           for r in payloads.json_structure_profile(df).collect()}
    assert got[("", "object")] == (2, None)
    assert got[("response", "array")] == (2, 1)
    assert got[("response[]", "object")] == (1, None)
    assert got[("response[].id", "number")] == (1, None)
    assert got[("response[].tags", "array")] == (1, 2)
    assert ("response[].tags[]", "string") not in got  # below the default depth


# --- silhouette ------------------------------------------------------------------------

def _brute_silhouette(x, labels):
    n = len(x)
    out = []
    for i in range(n):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        same = labels == labels[i]
        if same.sum() <= 1:
            out.append(0.0)
            continue
        a = d[same].sum() / (same.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels) if c != labels[i])
        out.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(out))


def _silhouette_points(spark):
    rng = np.random.default_rng(11)
    x = np.vstack([rng.normal(0, 1, (40, 3)), rng.normal(3, 1, (35, 3)), [[9.0, 9.0, 9.0]],
                   rng.normal(-4, 1, (20, 3))])
    labels = np.array([0] * 40 + [1] * 35 + [2] + [3] * 20)  # cluster 2 is a singleton
    df = spark.createDataFrame(
        [(f"t{i}", int(c), *map(float, row)) for i, (c, row) in enumerate(zip(labels, x))],
        "team string, cluster bigint, f1 double, f2 double, f3 double")
    return df, x, labels


# --- plans ---------------------------------------------------------------------------

def test_event_statistics_read_the_events_once(spark):
    t = FootballTables.from_parquet(spark, data_dir("sf0.001"))
    for df in (bronze.event_team_stats(t.raw.match_events, t.raw.feed_matches),
               reports.match_xg(t.silver_matches, t.silver_shots)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("match_events.parquet") == 1


def test_repeated_events_count_once_and_are_dealt_out_before_the_search(spark):
    # Made-up match whose event file landed twice.
    sides = ({"home_team_id": 1, "home_team_name": "A"}, {"away_team_id": 2, "away_team_name": "B"})
    feed = spark.createDataFrame([{
        "match_id": 7, "file_name": "matches_2018.json", "match_date": "2018-06-14", "home_score": 1, "away_score": 0,
        "home_team": sides[0], "away_team": sides[1], "landed_at": dt.datetime(2018, 6, 15)}], FEED_MATCHES)
    events = [{"match_id": 7, "event_index": k, "id": f"e{k}", "type": {"name": kind}, "team": {"id": team}, "pass": how}
              for k, (kind, team, how) in enumerate([
                  ("Pass", 1, {"length": 5.0}), ("Pass", 1, {"outcome": {"name": "Out"}}), ("Pressure", 1, None),
                  ("Duel", None, None), ("Shot", 2, None), ("Pass", 2, {"length": 9.0})])]
    stats = bronze.event_team_stats(spark.createDataFrame(events * 2, MATCH_EVENTS), feed)
    got = {r["team"]: (r["passes"], r["passes_completed"], r["shots"], r["shots_on_target"], r["pressures"], r["duels"])
           for r in stats.collect()}
    assert got == {"A": (2, 1, 0, 0, 1, 0), "B": (1, 1, 1, 0, 0, 0)}
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [match_id" in plan


def test_more_events_are_dealt_to_more_parts(spark, monkeypatch):
    t = FootballTables.from_parquet(spark, data_dir("sf0.001"))
    events = t.raw.match_events
    before = sorted(bronze.event_team_stats(events, t.raw.feed_matches).collect())
    few = events.count() // 12
    monkeypatch.setattr(bronze, "EVENTS_PER_PART", few)
    stats = bronze.event_team_stats(events, t.raw.feed_matches)
    plan = stats._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[match_id#\d+L?, event#\d+L?\], (\d+)", plan)[1] == str(-(-events.count() // few))
    assert sorted(stats.collect()) == before
