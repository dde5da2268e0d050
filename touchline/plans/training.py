"""Training jobs: expected-goals and match-outcome models.

Each job builds its training table, splits it (stratified, seeded), fits,
cross-validates, evaluates on the hold-out rows, saves the model with its
metadata and appends its parameters and metrics to the run log.  It returns
one row per metric.
"""

from __future__ import annotations

import datetime as dt
import statistics
import uuid
from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import boosting, evaluation, models, sampling
from touchline.operators.common import materialize
from touchline.operators.gold import MATCH_FEATURES, SHOT_FEATURES
from touchline.sources.layers import read_table, write_table

MODEL_VERSION = "1"
XG_PARAMS = models.BoostParams(rounds=300, max_depth=4, learning_rate=0.05, subsample=0.8,
                               feature_fraction=0.8, seed=42)
OUTCOME_PARAMS = models.BoostParams(rounds=500, max_depth=4, learning_rate=0.05, subsample=0.8,
                                    feature_fraction=0.8, min_rows_per_leaf=5, seed=42)
OUTCOME_PATIENCE = 50
OUTCOME_CLASSES = ["loss", "draw", "win"]
FOLDS = 5

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("experiment", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("logged_at", T.TimestampType()),
])
METRIC_SCHEMA = "metric string, value double"


def append_run_log(spark: SparkSession, log_path: str, experiment: str,
                   params: dict[str, float], metrics: dict[str, float]) -> str:
    """Append one run's parameters and metrics; earlier rows are never changed."""
    run_id = uuid.uuid4().hex
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = ([(experiment, run_id, "param", k, float(v), now) for k, v in params.items()]
            + [(experiment, run_id, "metric", k, float(v), now) for k, v in metrics.items()])
    spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
    return run_id


def read_run_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(log_path).select(
        "experiment", "run_id", "kind", "name", "value")


# --- expected goals --------------------------------------------------------------

def _xg_weighted(shots: DataFrame, positive_weight: float) -> DataFrame:
    return shots.withColumn("w", F.when(F.col("is_goal") == 1, F.lit(positive_weight))
                            .otherwise(F.lit(1.0))).withColumn(
        "label", F.col("is_goal").cast("double"))


def xg_fold_scores(shots: DataFrame, positive_weight: float,
                   params: models.BoostParams = XG_PARAMS) -> DataFrame:
    """The shots in five stratified folds, each scored (``p``) by a model of the other four."""
    folded = materialize(sampling.stratified_folds(
        _xg_weighted(shots, positive_weight), "event_id", "is_goal", FOLDS))

    def fit(k: int):
        def run():
            train = folded.filter(F.col("fold") != k)
            return models.fit_weighted(train, SHOT_FEATURES, params)
        return run

    folds = range(1, FOLDS + 1)
    fitted = models.run_parallel([fit(k) for k in folds])
    scored = [models.positive_probability(model, folded.filter(F.col("fold") == k), SHOT_FEATURES)
              for k, model in zip(folds, fitted)]
    return materialize(reduce(DataFrame.unionByName, scored).select("match_id", "event_id", "is_goal", "fold", "p"))


def xg_fold_report(scored: DataFrame) -> DataFrame:
    """Exact AUC of each fold's scores, then their mean and deviation."""
    found = {r["fold"]: r for r in evaluation.roc_auc(scored, "p", "is_goal", "fold").collect()}
    rows = []
    for k in range(1, FOLDS + 1):
        auc = found.get(k, {"auc": None, "positives": 0, "negatives": 0})
        rows.append((str(k), auc["auc"], int(auc["positives"] + auc["negatives"]), int(auc["positives"])))
    aucs = [r[1] for r in rows if r[1] is not None]
    rows.append(("mean", statistics.fmean(aucs) if aucs else None, None, None))
    rows.append(("std", statistics.pstdev(aucs) if aucs else None, None, None))
    return scored.sparkSession.createDataFrame(rows, "fold string, auc double, rows bigint, goals bigint")


def xg_cross_validation(shots: DataFrame, positive_weight: float,
                        params: models.BoostParams = XG_PARAMS) -> DataFrame:
    """Five stratified folds: fit on four, exact AUC on the fifth, then mean and std."""
    return xg_fold_report(xg_fold_scores(shots, positive_weight, params))


def _xg_calibration(scores: DataFrame) -> IsotonicRegressionModel:
    """The never-falling function of the score that is nearest to the goals scored.

    Fitted with more weight on goals, the models score every shot too high.
    Calibrated, the shots' probabilities add up to the number of goals.
    """
    rows = scores.withColumn("label", F.col("is_goal").cast("double"))
    return IsotonicRegression(featuresCol="p", labelCol="label", predictionCol="xg").fit(rows)


def train_xg_model(shot_features: DataFrame, model_path: str, log_path: str,
                   params: models.BoostParams = XG_PARAMS) -> DataFrame:
    """Fit, cross-validate, calibrate, evaluate, save and log the expected-goals model.

    Each run saves into a folder of its own, which the metadata name at the end:
    a run that fails midway leaves the earlier model in use.
    """
    spark = shot_features.sparkSession
    run = f"run-{uuid.uuid4().hex[:12]}"
    folder = f"{model_path}/{run}"
    shots = materialize(shot_features)
    weights = evaluation.class_weights(shots, "is_goal").first()
    pw = float(weights["positive_weight"] or 1.0)
    split = materialize(_xg_split(_xg_weighted(shots, pw)))
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")

    def fit_main():
        return models.fit_weighted(train, SHOT_FEATURES, params)

    def cross_validate():
        scores = write_table(xg_fold_scores(shots, pw, params), f"{folder}/fold_scores")
        _xg_calibration(scores).save(f"{folder}/calibration")
        return xg_fold_report(scores).collect()

    model, cv_rows = models.run_parallel([fit_main, cross_validate], 2)
    scored = models.positive_probability(model, test, SHOT_FEATURES)
    m = evaluation.binary_metrics(scored, "p", "is_goal").first()
    cv = {r["fold"]: r["auc"] for r in cv_rows}
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n"),
                                        F.sum("is_goal").alias("g")).collect()
    n = {r["split"]: (r["n"], r["g"]) for r in counts}
    metrics = {
        "auc": m["auc"], "brier": m["brier"], "log_loss": m["log_loss"],
        "cv_auc_mean": cv.get("mean"), "cv_auc_std": cv.get("std"),
        "train_rows": n.get("train", (0, 0))[0], "test_rows": n.get("test", (0, 0))[0],
        "test_goals": n.get("test", (0, 0))[1] or 0,
    }
    param_log = {"trees": params.rounds, "max_depth": params.max_depth,
                 "learning_rate": params.learning_rate, "subsample": params.subsample,
                 "feature_fraction": params.feature_fraction, "positive_weight": pw,
                 "seed": params.seed}
    models.save_json(f"{folder}/trees", model.as_lists())
    models.save_json(f"{model_path}/metadata", {
        "run": run, "features": SHOT_FEATURES, "params": param_log, "metrics": metrics,
        "description": "Goal probability of a shot from its geometry, timing, pressure, "
                       "body part and play type (binary boosted trees).",
        "version": MODEL_VERSION})
    append_run_log(spark, log_path, "xg", param_log,
                   {k: v for k, v in metrics.items() if v is not None})
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in metrics.items()],
                                 METRIC_SCHEMA)


def _xg_split(shots: DataFrame) -> DataFrame:
    return sampling.stratified_split(shots, "event_id", "is_goal")


def xg_holdout(shot_features: DataFrame) -> DataFrame:
    """The shots the expected-goals job holds out from fitting (its seeded 20 % test part).

    The split depends only on the shot ids, their labels and the seed, so
    this is the same set of rows the saved model was evaluated on.
    """
    return _xg_split(shot_features).filter(F.col("split") == "test").drop("split")


def xg_holdout_calibration(shot_features: DataFrame, model_path: str, bins: int = 10) -> DataFrame:
    """Calibration curve of the saved model on its own hold-out shots."""
    model, features = load_xg_model(model_path)
    scored = models.positive_probability(model, xg_holdout(shot_features), features)
    # Every comparison with a bin's edge would walk all trees again: each shot is scored once.
    return evaluation.calibration_curve(materialize(scored.select("is_goal", "p")), "p", "is_goal", bins)


def load_xg_model(model_path: str) -> tuple[boosting.Trees, list[str]]:
    meta = models.load_json(f"{model_path}/metadata")
    return boosting.Trees.from_lists(models.load_json(f"{model_path}/{meta['run']}/trees")), meta["features"]


def score_shots(shot_features: DataFrame, model_path: str) -> DataFrame:
    """Goal probability of every shot from the saved model, in its stored feature order."""
    model, features = load_xg_model(model_path)
    scored = models.positive_probability(model, shot_features, features, "xg")
    return scored.select("event_id", "xg")


def calibrated_shots(spark: SparkSession, model_path: str) -> DataFrame:
    """The shots that the saved model was trained on, each with its goal probability ``xg``.

    A shot's score ``p`` is that of the cross-validation model which had not seen it.
    """
    folder = f"{model_path}/{models.load_json(f'{model_path}/metadata')['run']}"
    scores = read_table(spark, f"{folder}/fold_scores")
    return IsotonicRegressionModel.load(f"{folder}/calibration").transform(scores).select(
        "match_id", "event_id", "is_goal", "p", "xg")


# --- match outcome ---------------------------------------------------------------

def _keyed(training_rows: DataFrame) -> DataFrame:
    # Training rows carry no id of their own: the hash of the whole row stands for it.
    return training_rows.withColumn("key", F.sha2(F.to_json(F.struct(*training_rows.columns)), 256))


def outcome_cross_validation(rows: DataFrame, params: models.BoostParams = OUTCOME_PARAMS) -> DataFrame:
    """Five stratified folds; unweighted, all rounds; accuracy per fold, mean and std."""
    folded = materialize(sampling.stratified_folds(_keyed(rows), "key", "class_index", FOLDS))
    others = F.filter(F.sequence(F.lit(1), F.lit(FOLDS)), lambda k: k != F.col("fold"))
    train = folded.select("*", F.explode(others.cast("array<string>")).alias("model")).withColumns(
        {"weight": F.lit(1.0), "watched": F.lit(False)})
    fitted = boosting.fit_models(train, MATCH_FEATURES, len(OUTCOME_CLASSES), params)
    scored = boosting.with_probabilities(folded.filter(F.col("fold").cast("string").isin(*fitted)), fitted,
                                         MATCH_FEATURES, OUTCOME_CLASSES, F.col("fold").cast("string"))
    right = F.coalesce(F.col("predicted_index") == F.col("class_index"), F.lit(False)).cast("double")
    out = [tuple(r) for r in scored.groupBy(F.col("fold").cast("string")).agg(
        F.avg(right), F.count(F.lit(1))).orderBy("fold").collect()]
    accs = [a for _, a, _ in out]
    out.append(("mean", statistics.fmean(accs) if accs else None, None))
    out.append(("std", statistics.pstdev(accs) if accs else None, None))
    return rows.sparkSession.createDataFrame(out, "fold string, accuracy double, rows bigint")


def _outcome_split(training_rows: DataFrame) -> DataFrame:
    return sampling.stratified_split(_keyed(training_rows), "key", "class_index")


def outcome_holdout(training_rows: DataFrame) -> DataFrame:
    """The matches the outcome job holds out from fitting (its seeded 20 % test part)."""
    return (_outcome_split(training_rows).filter(F.col("split") == "test")
            .drop("split", "key"))


def _with_outcome_names(pred: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(c) for c in OUTCOME_CLASSES])
    return (pred.withColumn("actual", F.get(names, F.col("class_index").cast("int")))
            .withColumn("predicted", F.get(names, F.col("predicted_index").cast("int"))))


def outcome_holdout_predictions(training_rows: DataFrame, om: boosting.OutcomeModel) -> DataFrame:
    """The saved outcome model's labelled predictions for its own hold-out matches."""
    return _with_outcome_names(om.predict(outcome_holdout(training_rows)))


def _watching(train: DataFrame, params: models.BoostParams) -> DataFrame:
    """Mark every fifth row of each model and class: it only decides when boosting stops.

    The choice for one model does not depend on the rows of another.
    """
    stratum = F.concat_ws(":", "model", "class_index")
    parts = sampling.stratified_folds(train.withColumn("stratum", stratum), "key", "stratum", 5, seed=params.seed + 1)
    return parts.withColumn("watched", F.col("fold") == 5)


def fit_outcome_model(training_rows: DataFrame, params: models.BoostParams = OUTCOME_PARAMS,
                      patience: int = OUTCOME_PATIENCE) -> tuple[boosting.OutcomeModel, DataFrame]:
    """Fit the three-class outcome model with early stopping; also returns the split rows.

    A fifth of the training rows, by class, is only watched: boosting stops
    after ``patience`` rounds that predict them no better.
    """
    split = materialize(_outcome_split(training_rows))
    train = split.filter(F.col("split") == "train").drop("split").withColumn("model", F.lit("outcome"))
    fitted = boosting.fit_models(_watching(train, params), MATCH_FEATURES, len(OUTCOME_CLASSES), params, patience)
    return boosting.OutcomeModel(MATCH_FEATURES, OUTCOME_CLASSES, fitted["outcome"]), split


def train_outcome_model(training_rows: DataFrame, model_path: str, log_path: str,
                        params: models.BoostParams = OUTCOME_PARAMS,
                        patience: int = OUTCOME_PATIENCE) -> DataFrame:
    """Fit and cross-validate the outcome model; evaluate, save and log it."""
    spark = training_rows.sparkSession
    (om, split), cv_rows = models.run_parallel([
        lambda: fit_outcome_model(training_rows, params, patience),
        lambda: outcome_cross_validation(training_rows, params).collect()], 2)
    pred = _with_outcome_names(om.predict(split.filter(F.col("split") == "test")))
    m = evaluation.multiclass_metrics(pred).first()
    cv = {r["fold"]: r["accuracy"] for r in cv_rows}
    counts = {r["split"]: r["n"] for r in
              split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    metrics = {"accuracy": m["accuracy"], "log_loss": m["log_loss"],
               "cv_accuracy_mean": cv.get("mean"), "cv_accuracy_std": cv.get("std"),
               "rounds": om.rounds, "train_rows": counts.get("train", 0),
               "test_rows": counts.get("test", 0)}
    param_log = {"max_rounds": params.rounds, "max_depth": params.max_depth,
                 "learning_rate": params.learning_rate, "subsample": params.subsample,
                 "feature_fraction": params.feature_fraction,
                 "min_rows_per_leaf": params.min_rows_per_leaf, "patience": patience,
                 "seed": params.seed}
    om.save(model_path, {"params": param_log, "metrics": metrics, "version": MODEL_VERSION,
                         "description": "Home win / draw / loss probabilities from the two "
                                        "sides' standings (boosted trees)."})
    append_run_log(spark, log_path, "outcome", param_log,
                   {k: v for k, v in metrics.items() if v is not None})
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in metrics.items()],
                                 METRIC_SCHEMA)


def edition_models(rows: DataFrame, params: models.BoostParams = OUTCOME_PARAMS, patience: int = OUTCOME_PATIENCE
                   ) -> tuple[dict[str, boosting.Trees], DataFrame]:
    """A model for each edition that has seen all earlier ones, and what there was to see.

    The second table has ``edition``, ``train_rows`` and the number of each outcome.
    An edition whose earlier matches lack an outcome has no model.
    """
    years = sorted(r["year"] for r in rows.select("year").distinct().collect() if r["year"] is not None)
    later = F.explode(F.filter(F.array(*[F.lit(y) for y in years]).cast("array<bigint>"), lambda y: y > F.col("year")))
    sizes = rows.groupBy("year").agg(F.count(F.lit(1)).alias("train_rows"), *[
        F.count_if(F.col("class_index") == k).alias(f"n_{c}") for k, c in enumerate(OUTCOME_CLASSES)])
    seen = materialize(sizes.select("*", later.alias("edition")).drop("year").groupBy("edition").agg(*[
        F.sum(c).alias(c) for c in ("train_rows", *[f"n_{c}" for c in OUTCOME_CLASSES])]))
    complete = seen.filter(F.least(*[f"n_{c}" for c in OUTCOME_CLASSES]) > 0)
    train = rows.select("*", later.alias("edition")).filter(
        F.col("edition").isin([r["edition"] for r in complete.collect()])).withColumns(
        {"key": F.col("match_id"), "weight": F.lit(1.0), "model": F.col("edition").cast("string")})
    return boosting.fit_models(_watching(train, params), MATCH_FEATURES, len(OUTCOME_CLASSES), params, patience), seen


def backtest_outcome_model(rows: DataFrame, params: models.BoostParams = OUTCOME_PARAMS,
                           patience: int = OUTCOME_PATIENCE) -> DataFrame:
    """How well each edition is predicted by a model of the earlier ones.

    ``rows`` has ``match_id``, ``year``, ``class_index`` and the features, which
    must not know the match or anything later.  The models of all editions are
    fitted side by side; each stops by a fifth of its own training rows.  For
    comparison, ``base_`` gives every match the outcome shares of the training
    rows.  An edition without a model has null measures.  Matches without an
    outcome only count as rows.
    """
    rows = materialize(rows)
    fitted, seen = edition_models(rows, params, patience)

    def measured(pred: DataFrame, prefix: str = "") -> DataFrame:
        known = _with_outcome_names(pred).filter("actual is not null")
        return evaluation.multiclass_metrics(known, ["year"]).select(
            "year", *[F.col(m).alias(prefix + m) for m in ("accuracy", "log_loss")])

    tests = rows.join(F.broadcast(seen), F.col("year") == F.col("edition"))
    total = sum((F.col(f"n_{c}") for c in OUTCOME_CLASSES), F.lit(0))
    shares = tests.withColumns({f"p_{c}": F.col(f"n_{c}") / F.nullif(total, F.lit(0)) for c in OUTCOME_CLASSES})
    chances = [f"p_{c}" for c in OUTCOME_CLASSES]
    shares = shares.withColumn("predicted_index", F.array_position(F.array(*chances), F.greatest(*chances)) - 1)
    year = F.col("year").cast("string")
    scored = boosting.with_probabilities(rows.filter(year.isin(*fitted)), fitted, MATCH_FEATURES, OUTCOME_CLASSES, year)
    return (tests.groupBy("year", "train_rows").agg(F.count(F.lit(1)).alias("test_rows"))
            .join(measured(scored), "year", "left").join(measured(shares, "base_"), "year", "left")
            .select("year", "train_rows", "test_rows", "accuracy", "log_loss", "base_accuracy", "base_log_loss"))
