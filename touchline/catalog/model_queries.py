"""Model queries: training jobs, cross-validation, scoring and importances.

Trained models and the run log live in the session workspace, in a folder
private to the raw data set.  Queries that need a model load the saved one
and train it first only when none has been saved yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.catalog.tables import FootballTables, dataset_workspace
from touchline.functions import round_half_even
from touchline.operators import boosting, evaluation, gold, models, reports
from touchline.operators.gold import pairing_features, qualifier_match_features
from touchline.operators.silver import upcoming_fixtures
from touchline.plans import forecast, training
from touchline.sources.layers import read_layer_table, table_exists, write_layer_table


def _paths(spark: SparkSession, root: str) -> dict[str, str]:
    base = dataset_workspace(spark, root, "models")
    return {"xg": f"{base}/xg", "outcome": f"{base}/outcome", "log": f"{base}/run_log"}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def train_xg_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, cross-validate, evaluate, save and log the expected-goals model."""
    p = _paths(spark, root)
    shots = FootballTables.from_parquet(spark, root).shot_features
    return training.train_xg_model(shots, p["xg"], p["log"])


def xg_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold stratified cross-validation of the expected-goals model (AUC per fold)."""
    shots = FootballTables.from_parquet(spark, root).shot_features
    pw = evaluation.class_weights(shots, "is_goal").first()["positive_weight"] or 1.0
    return training.xg_cross_validation(shots, float(pw))


def _xg_model(spark: SparkSession, root: str) -> str:
    p = _paths(spark, root)
    if not table_exists(spark, f"{p['xg']}/metadata"):
        train_xg_model(spark, root).collect()
    return p["xg"]


def score_shots(spark: SparkSession, root: str) -> DataFrame:
    """Goal probability of every shot from the saved expected-goals model."""
    path = _xg_model(spark, root)
    return training.score_shots(FootballTables.from_parquet(spark, root).shot_features, path)


def publish_match_xg(spark: SparkSession, root: str) -> DataFrame:
    """Write the calibrated xG of the trained model per match and side; return the table."""
    path = _xg_model(spark, root)
    t = FootballTables.from_parquet(spark, root)
    shots = training.calibrated_shots(spark, path).join(
        t.silver_shots.select("match_id", "event_id", "team_id"), ["match_id", "event_id"])
    out = dataset_workspace(spark, root, "models")
    write_layer_table(reports.model_match_xg(t.silver_matches, shots), out, "predictions", "match_xg")
    return read_layer_table(spark, out, "predictions", "match_xg")


def xg_holdout_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin calibration of the trained expected-goals model on the shots it held out."""
    path = _xg_model(spark, root)
    return training.xg_holdout_calibration(FootballTables.from_parquet(spark, root).shot_features,
                                           path)


def xg_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The expected-goals model's features ranked by importance."""
    model, features = training.load_xg_model(_xg_model(spark, root))
    return models.ranked_importances(spark, models.feature_importances(model, features))


def train_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Train, cross-validate, evaluate, save and log the match-outcome model."""
    p = _paths(spark, root)
    rows = FootballTables.from_parquet(spark, root).outcome_training_set
    return training.train_outcome_model(rows, p["outcome"], p["log"])


def outcome_cross_validation(spark: SparkSession, root: str) -> DataFrame:
    """Five-fold stratified cross-validation of the outcome model (accuracy per fold)."""
    rows = FootballTables.from_parquet(spark, root).outcome_training_set
    return training.outcome_cross_validation(rows)


def backtest_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of each edition's predictions by a model of the earlier editions."""
    t = FootballTables.from_parquet(spark, root)
    prior = gold.prior_match_features(t.silver_matches, t.silver_team_stats, t.silver_qualifiers)
    return training.backtest_outcome_model(gold.outcome_training_set(prior, None))


def _outcome_model(spark: SparkSession, root: str) -> boosting.OutcomeModel:
    """The saved outcome model; without one, it is fitted and saved first."""
    p = _paths(spark, root)
    if not table_exists(spark, f"{p['outcome']}/metadata"):
        rows = FootballTables.from_parquet(spark, root).outcome_training_set
        training.fit_outcome_model(rows)[0].save(p["outcome"], {"version": training.MODEL_VERSION})
    return boosting.OutcomeModel.load(p["outcome"])


def predict_matches(spark: SparkSession, root: str) -> DataFrame:
    """Home, draw and away percentages for every pairing of the latest edition's teams."""
    t = FootballTables.from_parquet(spark, root)
    return pairing_percentages(_outcome_model(spark, root), t.tournament_standings,
                               t.qualifier_standings)


def simulate_title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Write each team's chance of the title from the saved outcome model; return the table."""
    out = dataset_workspace(spark, root, "models")
    write_layer_table(forecast.title_odds(predict_matches(spark, root)), out, "predictions", "title_odds")
    return read_layer_table(spark, out, "predictions", "title_odds")


def pairing_percentages(om: boosting.OutcomeModel, standings: DataFrame,
                        qual_standings: DataFrame) -> DataFrame:
    """A model's outcome percentages for every ordered pair of the latest edition's teams."""
    pred = om.predict(pairing_features(standings, qual_standings))
    pct = {c: round_half_even(F.col(f"p_{c}") * F.lit(100.0)) for c in om.classes}
    return pred.select("home_team", "away_team", pct["win"].alias("p_home"),
                       pct["draw"].alias("p_draw"), pct["loss"].alias("p_away"))


def predict_upcoming_fixtures(spark: SparkSession, root: str) -> DataFrame:
    """Write home, draw and away percentages of every fixture not yet played; return the table."""
    t = FootballTables.from_parquet(spark, root)
    fixtures = upcoming_fixtures(t.raw.api_fixtures, t.team_names)
    predicted = fixture_percentages(_outcome_model(spark, root), fixtures, t.qualifier_standings)
    out = dataset_workspace(spark, root, "models")
    write_layer_table(predicted, out, "predictions", "upcoming_fixtures")
    return read_layer_table(spark, out, "predictions", "upcoming_fixtures")


def fixture_percentages(om: boosting.OutcomeModel, fixtures: DataFrame,
                        qual_standings: DataFrame) -> DataFrame:
    """A model's outcome percentages for qualifier fixtures; null for a team without a record."""
    features = qualifier_match_features(
        fixtures.select(F.col("fixture_id").alias("match_id"), "home_team", "away_team",
                        F.lit(None).cast("string").alias("home_result")), qual_standings)
    shares = om.predict(features).select(
        F.col("match_id").alias("fixture_id"),
        *[round_half_even(F.col(f"p_{c}") * F.lit(100.0)).alias(name)
          for c, name in (("win", "p_home"), ("draw", "p_draw"), ("loss", "p_away"))])
    return fixtures.join(shares, "fixture_id", "left").select(
        "fixture_id", "kickoff", "home_team", "away_team", "p_home", "p_draw", "p_away")


def _outcome_holdout(spark: SparkSession, root: str) -> DataFrame:
    om = _outcome_model(spark, root)
    rows = FootballTables.from_parquet(spark, root).outcome_training_set
    return training.outcome_holdout_predictions(rows, om)


def outcome_holdout_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Actual x predicted counts of the trained outcome model on the matches it held out."""
    return evaluation.confusion_matrix(_outcome_holdout(spark, root))


def outcome_holdout_class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class of the trained outcome model on its hold-out."""
    return evaluation.class_report(_outcome_holdout(spark, root))


def outcome_feature_importance(spark: SparkSession, root: str) -> DataFrame:
    """The outcome model's nineteen features ranked by importance."""
    return models.ranked_importances(spark, _outcome_model(spark, root).importances())


def training_run_log(spark: SparkSession, root: str) -> DataFrame:
    """The append-only run log of both training jobs (each trained once if never run)."""
    p = _paths(spark, root)
    for experiment, train in (("xg", train_xg_model), ("outcome", train_outcome_model)):
        logged = _exists(spark, p["log"]) and training.read_run_log(spark, p["log"]).filter(
            F.col("experiment") == experiment).limit(1).count() > 0
        if not logged:
            train(spark, root).collect()
    return training.read_run_log(spark, p["log"])

