"""Model evaluation over any scored table: AUC, calibration, class metrics.

These take a table of (score, label) or class probabilities, whatever
produced them, so they serve the trained models and the provider's own xG
alike.  Exact AUC needs the rows in score order; it is computed from
per-score counts with range-partitioned running sums (see ``scan``), never
by sorting everything in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import round_half_even
from touchline.functions.core import null_of
from touchline.operators.common import broadcast_one_row, checked_broadcast, materialize
from touchline.operators.scan import running_totals

#: Probabilities are clipped to [EPS, 1 - EPS] before taking logarithms.
LOG_EPS = 1e-15
#: Outcome classes in label order (loss, draw, win).
CLASSES = ["loss", "draw", "win"]
#: Number of equal-width score bins used by the approximate AUC.
APPROX_AUC_BINS = 10_000
#: Grade thresholds: (excellent, good, fair) lower bounds per metric.
GRADE_THRESHOLDS = {"auc": (0.80, 0.75, 0.70), "accuracy": (0.60, 0.50, 0.40)}


def _clip(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(LOG_EPS)), F.lit(1.0 - LOG_EPS))


def _scoped_counts(rows: DataFrame, score: Column, label: str, group: str | None) -> DataFrame:
    """Positives and negatives per score, for each group (scope 1) and overall (scope 0).

    The rows are counted once, by group; the overall counts are sums of those.
    """
    own = null_of("bigint") if group is None else F.col(group).cast("bigint")
    counts = rows.groupBy(own.alias("_group"), score.alias("_score")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    scopes = [F.struct(F.lit(0).alias("_scope"), null_of("bigint").alias("_group"))]
    if group is not None:
        scopes.append(F.struct(F.lit(1).alias("_scope"), F.col("_group").alias("_group")))
    return (counts.select(F.inline(F.array(*scopes)), "_score", "pos", "neg")
            .groupBy("_scope", "_group", "_score")
            .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")))


def _auc_from_counts(counts: DataFrame) -> DataFrame:
    """AUC per (_scope, _group) from per-score positive / negative counts.

    Each score contributes pos * (negatives strictly below + negatives tied / 2).
    """
    below = running_totals(counts, ["_scope", "_group"], [F.col("_score")],
                           {"neg_below": F.col("neg")})
    return below.groupBy("_scope", "_group").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("_area"),
        F.sum("pos").cast("bigint").alias("positives"),
        F.sum("neg").cast("bigint").alias("negatives"))


def _finish_auc(area: DataFrame, group: str | None) -> DataFrame:
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    cols = [auc.alias("auc"), "positives", "negatives"]
    if group is not None:
        cols = [F.col("_group").alias(group)] + cols
    return area.select("_scope", *cols)


def roc_auc(scored: DataFrame, score: str, label: str, group: str | None = None) -> DataFrame:
    """Exact area under the ROC curve, per ``group`` value and overall (group null).

    Ties between a positive and a negative count one half.  Null when a
    class is empty.
    """
    rows = scored.filter(F.col(score).isNotNull())
    counts = _scoped_counts(rows, F.col(score), label, group)
    return _finish_auc(_auc_from_counts(counts), group).drop("_scope")


def approx_roc_auc(scored: DataFrame, score: str, label: str, group: str | None = None,
                   bins: int = APPROX_AUC_BINS) -> DataFrame:
    """AUC from a fixed number of equal-width score bins over [0, 1].

    Pairs that share a bin count one half, so the error is at most half the
    share of (positive, negative) pairs falling in a common bin.  The binned
    table has at most ``bins`` rows per group, whatever the input size.
    """
    rows = scored.filter(F.col(score).isNotNull())
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    counts = _scoped_counts(rows, b.cast("bigint"), label, group)
    return _finish_auc(_auc_from_counts(counts), group).drop("_scope")


def binary_metrics(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Brier score, log loss and AUC (4 decimals) with row and positive counts."""
    rows = scored.filter(F.col(score).isNotNull())
    p, y = F.col(score), F.col(label).cast("double")
    q = _clip(p)
    base = rows.agg(
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(-(y * F.log(q) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - q))).alias("log_loss"),
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label)).cast("bigint").alias("goals"))
    auc = roc_auc(rows, score, label).select("auc", F.lit(1).alias("_k"))
    return base.withColumn("_k", F.lit(1)).join(broadcast_one_row(auc), "_k", "left").select(
        round_half_even("brier", 4).alias("brier"),
        round_half_even("log_loss", 4).alias("log_loss"),
        round_half_even("auc", 4).alias("auc"), "rows", "goals")


def calibration_curve(scored: DataFrame, score: str, label: str, bins: int = 10) -> DataFrame:
    """Mean score and observed rate in equal right-closed bins of [0, 1].

    Bin k holds (k-1)/n < p <= k/n, with p = 0 in bin 1; empty bins are left out.
    """
    p = F.col(score)
    expr = F.when(p <= F.lit(1 / bins), F.lit(1))
    for k in range(2, bins + 1):
        expr = expr.when(p <= F.lit(k / bins), F.lit(k))
    rows = scored.filter(p.isNotNull()).withColumn("bin", expr.cast("bigint"))
    return (rows.filter(F.col("bin").isNotNull()).groupBy("bin")
            .agg(F.avg(score).alias("mean_predicted"),
                 F.avg(F.col(label).cast("double")).alias("observed_rate"),
                 F.count(F.lit(1)).alias("rows")))


def score_histogram(scored: DataFrame, score: str, label: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the score per label over that label's own range.

    Bin k holds lower <= x < upper, the last bin also its upper edge; every
    bin appears, empty ones with 0.  When a class has a single value the
    range is widened by 0.5 on each side.
    """
    # Two columns, read for the ranges and again for the bins: computed once.
    rows = materialize(scored.filter(F.col(score).isNotNull()).select(label, score))
    ranges = rows.groupBy(label).agg(F.min(score).alias("lo0"), F.max(score).alias("hi0"))
    ranges = ranges.select(
        label,
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    # Edge k of a class is lo + k * (hi - lo) / bins, the same expression for
    # binning and for reporting, so a value on an edge lands consistently.
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)

    def edge(k: Column) -> Column:
        return F.col("lo") + k * width

    # One range row per label value: broadcast after a size check.
    small = checked_broadcast(ranges, 1000)
    placed = rows.join(small, label, "inner")
    x = F.col(score)
    guess = F.least(F.greatest(F.floor((x - F.col("lo")) / width), F.lit(0)), F.lit(bins - 1))
    fixed = (F.when(x < edge(guess), guess - 1)
             .when((guess < bins - 1) & (x >= edge(guess + 1)), guess + 1)
             .otherwise(guess))
    counts = (placed.select(label, (fixed + 1).cast("bigint").alias("bin"))
              .groupBy(label, "bin").agg(F.count(F.lit(1)).alias("rows")))
    cells = ranges.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    cells = cells.withColumn("bin", F.col("bin").cast("bigint"))
    out = cells.join(counts, [label, "bin"], "left")
    return out.select(
        F.col(label).cast("bigint").alias(label), "bin",
        edge(F.col("bin") - 1).alias("lower"), edge(F.col("bin")).alias("upper"),
        F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows"))


# --- three-class predictions -------------------------------------------------

def predicted_class(p_loss: Column, p_draw: Column, p_win: Column) -> Column:
    """The most probable class; ties go to loss, then draw, then win."""
    best = F.greatest(p_loss, p_draw, p_win)
    return (F.when(p_loss == best, F.lit("loss")).when(p_draw == best, F.lit("draw"))
            .otherwise(F.lit("win")))


def multiclass_metrics(pred: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and log loss (4 decimals) of (actual, p_loss, p_draw, p_win) rows, per group of ``by``."""
    q = (F.when(F.col("actual") == "loss", F.col("p_loss"))
         .when(F.col("actual") == "draw", F.col("p_draw"))
         .when(F.col("actual") == "win", F.col("p_win")))
    correct = F.when(F.col("predicted") == F.col("actual"), 1.0).otherwise(0.0)
    return pred.groupBy(*by).agg(
        round_half_even(F.avg(correct), 4).alias("accuracy"),
        round_half_even(F.avg(-F.log(_clip(q))), 4).alias("log_loss"),
        F.count(F.lit(1)).alias("rows"))


def _class_frame(spark) -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(CLASSES)], "class string, ord int")


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Actual x predicted counts over the three classes, empty cells 0."""
    spark = pred.sparkSession
    counts = pred.groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("rows"))
    cells = spark.createDataFrame([(a, p) for a in CLASSES for p in CLASSES],
                                  "actual string, predicted string")
    return (cells.join(checked_broadcast(counts, 1000), ["actual", "predicted"], "left")
            .select("actual", "predicted",
                    F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")))


def class_report(pred: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class; a zero denominator gives 0."""
    spark = pred.sparkSession
    per_actual = pred.groupBy(F.col("actual").alias("class")).agg(
        F.count(F.lit(1)).alias("support"),
        F.sum(F.when(F.col("predicted") == F.col("actual"), 1).otherwise(0)).alias("correct"))
    per_pred = pred.groupBy(F.col("predicted").alias("class")).agg(
        F.count(F.lit(1)).alias("predicted_n"))
    j = (_class_frame(spark).join(per_actual, "class", "left")
         .join(per_pred, "class", "left"))
    support = F.coalesce("support", F.lit(0).cast("bigint"))
    correct = F.coalesce("correct", F.lit(0).cast("bigint")).cast("double")
    npred = F.coalesce("predicted_n", F.lit(0).cast("bigint"))
    precision = F.when(npred > 0, correct / npred).otherwise(F.lit(0.0))
    recall = F.when(support > 0, correct / support).otherwise(F.lit(0.0))
    rows = j.select("class", precision.alias("precision"), recall.alias("recall"),
                    support.alias("support"))
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                F.lit(2.0) * F.col("precision") * F.col("recall")
                / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return rows.select("class", "precision", "recall", f1.alias("f1"), "support")


def mean_probability_by_class(pred: DataFrame) -> DataFrame:
    """Mean predicted probability of each outcome per actual outcome."""
    return pred.groupBy("actual").agg(
        F.avg("p_loss").alias("mean_p_loss"), F.avg("p_draw").alias("mean_p_draw"),
        F.avg("p_win").alias("mean_p_win"), F.count(F.lit(1)).alias("rows"))


def grade(metric: Column, value: Column) -> Column:
    """'excellent' / 'good' / 'fair' / 'poor' by the metric's thresholds."""
    out = None
    for name, (ex, good, fair) in GRADE_THRESHOLDS.items():
        graded = (F.when(value >= ex, F.lit("excellent")).when(value >= good, F.lit("good"))
                  .when(value >= fair, F.lit("fair")).otherwise(F.lit("poor")))
        cond = metric == name
        out = F.when(cond, graded) if out is None else out.when(cond, graded)
    return F.when(value.isNull(), null_of("string")).otherwise(out)


def class_weights(labels: DataFrame, label: str) -> DataFrame:
    """Negatives, positives and the positive weight negatives / positives."""
    counts = labels.agg(
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("negatives"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives"))
    return counts.select(
        "negatives", "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
        .alias("positive_weight"))
