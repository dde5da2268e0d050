"""Scalar column expressions: results, numbers, dates, pitch geometry, codes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WIN, DRAW, LOSS = "win", "draw", "loss"

#: Pitch geometry of the event feed: a 120 x 80 pitch, goal centre at (120, 40).
GOAL_X, GOAL_Y = 120.0, 40.0
#: Small offset that keeps the angle finite for shots on the goal line.
ANGLE_EPSILON = 0.0001

#: Canonical stage names and their order; any other stage ranks 0.
STAGE_RANKS = {
    "group": 1,
    "round_of_16": 2,
    "quarter_final": 3,
    "semi_final": 4,
    "third_place": 5,
    "final": 6,
}

#: Upper edges of the shot distance bands (right-closed) and their labels.
DISTANCE_BANDS = [
    (6.0, "0-6m"),
    (11.0, "6-11m"),
    (18.0, "11-18m"),
    (25.0, "18-25m"),
    (35.0, "25-35m"),
    (130.0, "35m+"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_of(type_name: str) -> Column:
    """A typed null literal."""
    return F.lit(None).cast(type_name)


# --- match results ----------------------------------------------------------

def score_result(home_goals: Column | str, away_goals: Column | str) -> Column:
    """'win' / 'draw' / 'loss' for the home side; null when a score is null."""
    h, a = _col(home_goals), _col(away_goals)
    return (F.when(h.isNull() | a.isNull(), null_of("string"))
            .when(h > a, F.lit(WIN))
            .when(h == a, F.lit(DRAW))
            .otherwise(F.lit(LOSS)))


def invert_result(result: Column | str) -> Column:
    """The opponent's view: win and loss swap; draw and null stay."""
    r = _col(result)
    return F.when(r == WIN, F.lit(LOSS)).when(r == LOSS, F.lit(WIN)).otherwise(r)


def result_from_letter(letter: Column | str) -> Column:
    """Results-CSV letters H / D / A as the home side's result (case matters)."""
    c = _col(letter)
    return (F.when(c == "H", F.lit(WIN)).when(c == "D", F.lit(DRAW))
            .when(c == "A", F.lit(LOSS)).otherwise(null_of("string")))


def result_label(result: Column | str) -> Column:
    """Outcome label: win 1, draw 0, loss -1, anything else 0."""
    r = _col(result)
    return (F.when(r == WIN, F.lit(1)).when(r == LOSS, F.lit(-1))
            .otherwise(F.lit(0)).cast("bigint"))


# --- numbers ----------------------------------------------------------------

def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(F.isnan(c), null_of("double")).otherwise(c)


def safe_double(text: Column | str, default: float | None = 0.0) -> Column:
    """Text read as a number; empty, null, 'nan' or junk gives ``default``."""
    value = nan_to_null(_col(text).try_cast("double"))
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def safe_long(text: Column | str, default: int | None = 0) -> Column:
    """Text read as a number and truncated toward zero ('3.7' -> 3)."""
    value = nan_to_null(_col(text).try_cast("double")).try_cast("bigint")
    return value if default is None else F.coalesce(value, F.lit(int(default)).cast("bigint"))


def round_half_even(c: Column | str, digits: int = 1) -> Column:
    """Round to ``digits`` decimals, ties to even, as ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def mean_half_even(c: Column | str, digits: int = 1) -> Column:
    """Aggregate: mean of the non-null values, rounded half-even.

    The sum is taken in exact decimal arithmetic so that the result does not
    depend on the order in which partitions are combined; a tie such as 72.25
    therefore always rounds the same way.
    """
    value = _col(c)
    exact_sum = F.sum(value.cast("decimal(38,6)")).cast("double")
    return round_half_even(exact_sum / F.count(value), digits)


def zero_as_null(c: Column | str) -> Column:
    """A coordinate of exactly 0 counts as missing."""
    c = _col(c)
    return F.when(c == 0, null_of("double")).otherwise(c)


# --- dates ------------------------------------------------------------------

def parse_strict_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` at midnight; any other form fails the job (ANSI parse)."""
    return F.to_timestamp(_col(text), "yyyy-MM-dd")


def parse_timestamp_any(text: Column | str, formats: Sequence[str]) -> Column:
    """The first of ``formats`` that parses the whole text; null if none does."""
    c = _col(text)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in formats])


def parse_iso_instant(text: Column | str) -> Column:
    """An ISO 8601 time with offset as a UTC instant; null when unreadable."""
    return F.try_to_timestamp(_col(text), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))


def edition_year(file_name: Column | str) -> Column:
    """The four-digit edition year embedded in a file name."""
    digits = F.regexp_extract(_col(file_name), r"(\d{4})", 1)
    return F.when(digits == "", null_of("bigint")).otherwise(digits.try_cast("bigint"))


# --- pitch geometry ---------------------------------------------------------

def shot_distance(x: Column | str, y: Column | str) -> Column:
    """Straight-line distance to the goal centre, in pitch units."""
    dx, dy = _col(x) - F.lit(GOAL_X), _col(y) - F.lit(GOAL_Y)
    return F.sqrt(dx * dx + dy * dy)


def shot_angle(x: Column | str, y: Column | str) -> Column:
    """Lateral offset over depth to the goal line (a tangent, not an angle)."""
    return F.abs(_col(y) - F.lit(GOAL_Y)) / (F.lit(GOAL_X) - _col(x) + F.lit(ANGLE_EPSILON))


def distance_band(distance: Column | str) -> Column:
    """Right-closed distance bands; 0 and anything beyond 130 give null."""
    d = _col(distance)
    expr = None
    lower = 0.0
    for upper, label in DISTANCE_BANDS:
        cond = (d > F.lit(lower)) & (d <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        lower = upper
    return expr.otherwise(null_of("string"))


def xg_band(xg: Column | str) -> Column:
    """'high' above 0.3, 'medium' from 0.1 to 0.3, 'low' below 0.1."""
    p = _col(xg)
    return (F.when(p > 0.3, F.lit("high")).when(p >= 0.1, F.lit("medium"))
            .when(p < 0.1, F.lit("low")).otherwise(null_of("string")))


# --- codes ------------------------------------------------------------------

def lookup_code(c: Column | str, codes: Mapping[str, int], default: int | None) -> Column:
    """Map a text value through a small fixed code table."""
    c = _col(c)
    expr = None
    for key, code in codes.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    fallback = null_of("bigint") if default is None else F.lit(default)
    return expr.otherwise(fallback).cast("bigint")


def stage_rank(stage: Column | str) -> Column:
    """Stage order for 'furthest stage': unknown or null ranks 0."""
    return lookup_code(stage, STAGE_RANKS, 0)


def stage_code(stage: Column | str) -> Column:
    """Stage feature of the outcome model: unknown or null counts as group (1)."""
    return lookup_code(stage, STAGE_RANKS, 1).cast("double")
