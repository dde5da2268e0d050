"""Layer jobs written to disk, and the model operators with few boosting rounds."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.support import data_dir
from touchline.catalog import model_queries
from touchline.catalog.tables import FootballTables
from touchline.operators import boosting, evaluation, models
from touchline.operators.gold import MATCH_FEATURES, SHOT_FEATURES
from touchline.operators.silver import upcoming_fixtures
from touchline.plans import layers, silver_checks, training
from touchline.sources.layers import read_layer_table, write_layer_table
from touchline.sources.raw import API_FIXTURES

SMALL = models.BoostParams(rounds=4, max_depth=3, learning_rate=0.3, subsample=0.8,
                           feature_fraction=0.8, min_rows_per_leaf=2, seed=42)


def test_layer_jobs_write_what_the_lazy_tables_compute(spark):
    root = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="layers-")
    report = {(r["layer"], r["table"]): r["rows"]
              for r in layers.refresh_gold_from_raw(spark, root, out).collect()}
    assert len(report) == 14
    t = FootballTables.from_parquet(spark, root)
    for layer, table, lazy in [("silver", "matches", t.silver_matches),
                               ("silver", "shots", t.silver_shots),
                               ("gold", "tournament_standings", t.tournament_standings),
                               ("gold", "shot_features", t.shot_features)]:
        written = read_layer_table(spark, out, layer, table)
        assert report[(layer, table)] == written.count()
        assert sorted(written.collect()) == sorted(lazy.select(*written.columns).collect())


def test_quarantine_holds_each_failing_row_once_per_rule(spark):
    t = FootballTables.from_parquet(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="quality-")
    report = silver_checks.check_silver_quality(
        {"matches": t.silver_matches, "shots": t.silver_shots, "team_stats": t.silver_team_stats,
         "qualifiers": t.silver_qualifiers}, out).collect()
    held = read_layer_table(spark, out, "quality", "quarantine").groupBy("rule").count().collect()
    assert {r["rule"]: r["count"] for r in held} == {r["rule"]: r["failed"] for r in report if r["failed"]}


@pytest.fixture(scope="module")
def workspace():
    return tempfile.mkdtemp(prefix="models-")


def test_xg_model_round_trip_and_run_log(spark, workspace):
    shots = FootballTables.from_parquet(spark, data_dir("sf0.001")).shot_features
    model_path, log = f"{workspace}/xg", f"{workspace}/log"
    metrics = {r["metric"]: r["value"] for r in
               training.train_xg_model(shots, model_path, log, SMALL).collect()}
    assert 0.0 <= metrics["auc"] <= 1.0 and 0.0 <= metrics["brier"] <= 1.0
    assert metrics["train_rows"] + metrics["test_rows"] == shots.count()
    first = training.score_shots(shots, model_path).collect()
    again = training.score_shots(shots, model_path).collect()
    assert sorted(first) == sorted(again)
    assert all(0.0 <= r["xg"] <= 1.0 for r in first)
    model, features = training.load_xg_model(model_path)
    assert features == SHOT_FEATURES
    assert sum(v for _, v in models.feature_importances(model, features)) == pytest.approx(1.0)

    # The hold-out calibration covers exactly the test shots, binned as a plain loop would.
    holdout = {r["event_id"]: r["is_goal"] for r in training.xg_holdout(shots).collect()}
    assert len(holdout) == metrics["test_rows"]
    bins: dict[int, list[tuple[float, int]]] = {}
    for r in first:
        if r["event_id"] in holdout:
            k = max(1, math.ceil(r["xg"] * 10 - 1e-12))
            bins.setdefault(k, []).append((r["xg"], holdout[r["event_id"]]))
    curve = {r["bin"]: r for r in training.xg_holdout_calibration(shots, model_path).collect()}
    assert set(curve) == set(bins)
    for k, members in bins.items():
        assert curve[k]["rows"] == len(members)
        assert curve[k]["mean_predicted"] == pytest.approx(sum(p for p, _ in members) / len(members))
        assert curve[k]["observed_rate"] == pytest.approx(sum(g for _, g in members) / len(members))

    # The published xG: pool neighbours by score until the goal rate never falls.
    calibrated = training.calibrated_shots(spark, model_path).collect()
    assert len(calibrated) == len(first)
    blocks: list[list[float]] = []
    for p in sorted({r["p"] for r in calibrated}):
        same = [r["is_goal"] for r in calibrated if r["p"] == p]
        blocks.append([sum(same), len(same), [p]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            goals, n, scores = blocks.pop()
            blocks[-1] = [blocks[-1][0] + goals, blocks[-1][1] + n, blocks[-1][2] + scores]
    rate = {p: goals / n for goals, n, scores in blocks for p in scores}
    assert [r["xg"] for r in calibrated] == pytest.approx([rate[r["p"]] for r in calibrated])
    assert sum(r["xg"] for r in calibrated) == pytest.approx(sum(r["is_goal"] for r in calibrated))

    before = sorted(training.read_run_log(spark, log).collect())
    training.train_xg_model(shots, model_path, log, SMALL).collect()
    after = training.read_run_log(spark, log)
    assert after.select("run_id").distinct().count() == 2
    assert set(before) <= set(after.collect())


def test_outcome_model_probabilities_sum_to_one(spark, workspace):
    rows = FootballTables.from_parquet(spark, data_dir("sf0.001")).outcome_training_set
    model_path, log = f"{workspace}/outcome", f"{workspace}/log"
    metrics = {r["metric"]: r["value"] for r in
               training.train_outcome_model(rows, model_path, log, SMALL, patience=2).collect()}
    assert 1 <= metrics["rounds"] <= SMALL.rounds
    om = boosting.OutcomeModel.load(model_path)
    assert om.features == MATCH_FEATURES
    pred = om.predict(rows)
    sums = pred.select((F.col("p_loss") + F.col("p_draw") + F.col("p_win")).alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)
    again = boosting.OutcomeModel.load(model_path).predict(rows)
    cols = ["match_id", "p_loss", "p_draw", "p_win", "predicted_index"]
    assert sorted(pred.select(*cols).collect()) == sorted(again.select(*cols).collect())

    # Every ordered pair of the latest edition's teams gets percentages.
    t = FootballTables.from_parquet(spark, data_dir("sf0.001"))
    latest = t.tournament_standings.agg(F.max("year")).first()[0]
    teams = {r["team"] for r in t.tournament_standings.filter(F.col("year") == latest).collect()}
    pairs = model_queries.pairing_percentages(om, t.tournament_standings, t.qualifier_standings).collect()
    assert sorted((r["home_team"], r["away_team"]) for r in pairs) == sorted(
        (a, b) for a in teams for b in teams if a != b)
    for r in pairs:
        shares = r["p_home"], r["p_draw"], r["p_away"]
        assert min(shares) >= 0 and sum(shares) == pytest.approx(100, abs=0.2)

    # Fixtures not yet played; the last one's home team has no record.
    known = sorted(r["team"] for r in t.qualifier_standings.collect())[:2]
    table = [(1, None, *known), (2, None, *known), (3, None, "no such team", known[0])]
    fixtures = spark.createDataFrame(table, "fixture_id bigint, kickoff timestamp, home_team string, away_team string")
    got = {r["fixture_id"]: r[4:] for r in
           model_queries.fixture_percentages(om, fixtures, t.qualifier_standings).collect()}
    assert got[1] == got[2] and sum(got[1]) == pytest.approx(100, abs=0.2)
    assert got[3] == (None, None, None)

    # On the hold-out, the confusion matrix reproduces the job's own accuracy.
    held = training.outcome_holdout_predictions(rows, om)
    cells = evaluation.confusion_matrix(held).collect()
    assert len(cells) == 9
    total = sum(c["rows"] for c in cells)
    assert total == metrics["test_rows"]
    diagonal = sum(c["rows"] for c in cells if c["actual"] == c["predicted"])
    assert round(diagonal / total, 4) == pytest.approx(metrics["accuracy"])
    support = {r["class"]: r["support"] for r in evaluation.class_report(held).collect()}
    for name in om.classes:
        assert support[name] == sum(c["rows"] for c in cells if c["actual"] == name)


def test_upcoming_fixtures_have_only_unstarted_records(spark):
    # Made-up fixture records: (id, status, date, home, away).
    records = [(1, "NS", "2025-06-02T18:00:00+00:00", "B", "C"), (1, "NS", "2025-06-01T18:00:00+00:00", "A", "C"),
               (2, "NS", "2025-06-01T18:00:00+00:00", "A", "B"), (2, "FT", "2025-06-01T18:00:00+00:00", "A", "B"),
               (3, None, None, "A", "B"), (None, "NS", None, "A", "B"), (4, "NS", None, None, "B")]
    rows = [(None, {"id": i, "date": d, "status": {"short": s}}, None,
             {"home": {"name": h}, "away": {"name": a}}, None, None) for i, s, d, h, a in records]
    names = spark.createDataFrame([("A", "Alpha")], "alias string, canonical string")
    got = upcoming_fixtures(spark.createDataFrame(rows, API_FIXTURES), names).collect()
    assert sorted((r["fixture_id"], r["home_team"], r["away_team"]) for r in got) == [
        (1, "Alpha", "C"), (4, None, "B")]


def test_empty_layer_table_is_typed_or_kept_on_request(spark):
    out = tempfile.mkdtemp(prefix="layer-empty-")
    full = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    empty = full.filter(F.col("id") < 0)
    assert write_layer_table(full, out, "silver", "t") == 2
    assert write_layer_table(empty, out, "silver", "t", skip_empty=True) == 0
    assert sorted(read_layer_table(spark, out, "silver", "t").collect()) == sorted(full.collect())
    assert write_layer_table(empty, out, "silver", "t") == 0
    kept = read_layer_table(spark, out, "silver", "t")
    assert kept.count() == 0 and kept.schema == full.schema


def test_trees_are_fitted_on_all_rows_in_no_more_parts_than_cores(spark, monkeypatch):
    seen = []

    class Fitted:
        def fit(self, rows):
            seen.append((rows.rdd.getNumPartitions(), rows.count()))

    monkeypatch.setattr(models, "pipeline", lambda *_: Fitted())
    rows = spark.range(0, 500, numPartitions=40).selectExpr("id AS distance", "1.0D AS label", "1.0D AS w")
    models.fit_weighted(rows, ["distance"], SMALL)
    assert seen == [(spark.sparkContext.defaultParallelism, 500)]


def test_rows_that_no_split_tells_apart_are_learnt_from_as_one(spark, monkeypatch):
    seen = []
    fit = models.GBTClassifier.fit
    monkeypatch.setattr(models.GBTClassifier, "fit", lambda trees, rows: seen.append(rows) or fit(trees, rows))
    # A thousand places, and a kind so rare that no quantile falls on it.
    rows = spark.range(0, 8000, numPartitions=8).selectExpr(
        "id % 1000 AS distance", "int(id % 1000 = 7) AS rare", "double(id % 1000 < 300) AS label", "2.0D AS w")
    features = ["distance", "rare"]
    model = models.fit_weighted(rows, features, SMALL)
    assert seen[0].count() <= 2 * models.BINS + 2
    assert seen[0].agg(F.sum("w")).first()[0] == 16000
    assert {tuple(r) for r in seen[0].select("rare").distinct().collect()} == {(0.0,), (1.0,)}
    scored = models.positive_probability(model, rows, features)
    assert scored.columns == ["label", "w", *features, "p"]
    near, far = (scored.filter(c).agg(F.avg("p")).first()[0] for c in ("distance < 250", "distance > 350"))
    assert near > 0.6 > 0.4 > far


def test_every_held_out_shot_is_scored_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    def score(place: float) -> float:
        scored.add(1)
        return place / 100

    monkeypatch.setattr(training, "load_xg_model", lambda _: (None, ["distance"]))
    monkeypatch.setattr(models, "positive_probability",
                        lambda _, shots, features: shots.withColumn("p", F.udf(score, "double")(*features)))
    shots = spark.range(100).selectExpr("string(id) AS event_id", "double(id) AS distance", "id % 4 = 0 AS goal")
    curve = training.xg_holdout_calibration(shots.select("*", F.col("goal").cast("bigint").alias("is_goal")), "").collect()
    assert sum(r["rows"] for r in curve) == 20
    assert scored.value == 20


def test_rounds_of_trees_wait_for_no_spark_jobs(spark):
    rows = spark.range(600).selectExpr("id % 50 AS distance", "double(id % 50 < 20) AS label", "1.0D AS w")
    jobs = []
    for rounds in (2, 12):
        spark.sparkContext.setJobGroup(f"rounds-{rounds}", "")
        models.fit_weighted(rows, ["distance"], models.BoostParams(rounds=rounds))
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"rounds-{rounds}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_trees_split_features_where_their_bins_begin(spark):
    # Every value has its own share of goals, and cuts fall on values.
    rows = spark.range(4000).selectExpr("double(id % 200) AS distance", "double(id % 200 < 77) AS label", "1.0D AS w")
    cuts = models._cuts(rows, ["distance"])["distance"]
    trees = models.fit_weighted(rows, ["distance"], models.BoostParams(rounds=5, max_depth=2, subsample=1.0))
    used = trees.threshold[trees.threshold < math.inf]
    assert len(used) and all(math.nextafter(t, math.inf) in cuts for t in used)
