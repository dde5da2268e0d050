"""Silver: clean, deduplicate and normalise names.

Name lookups are exact (case, blanks and Unicode form count); values the
alias table does not list pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import distance_band, invert_result, round_half_even
from touchline.functions.core import parse_iso_instant
from touchline.operators.bronze import (
    EVENT_FEED,
    FIXTURE_FEED,
    MATCH_COLUMNS,
    REPORTED,
    RESULTS_CSV,
    first_landed,
)
from touchline.operators.common import asc, keep_first, resolve_names, two_sides

#: Trust placed in each source; any other source gets the fallback.
SOURCE_WEIGHTS = {EVENT_FEED: 0.8, RESULTS_CSV: 0.5, FIXTURE_FEED: 0.5}
UNKNOWN_SOURCE_WEIGHT = 0.3
#: Source order used when one match and team is reported more than once.
SOURCE_ORDER = {EVENT_FEED: 0, RESULTS_CSV: 1, FIXTURE_FEED: 2}
#: Shots farther than this from goal are impossible and dropped.
MAX_SHOT_DISTANCE = 130.0
NOT_GIVEN = "not given"

SILVER_MATCH_COLUMNS = MATCH_COLUMNS + ["goal_diff", "source_weight"]

#: Metrics that become 0 when missing (pressures stays null: only the event
#: feed measures it).
ZERO_FILLED_METRICS = [
    "passes", "passes_completed", "pass_accuracy", "shots", "shots_on_target",
    "duels", "duels_won", "possession", "corners", "yellow_cards", "red_cards",
    "fouls",
]

SILVER_TEAM_STAT_COLUMNS = [
    "match_id", "team", "source", "competition", "year", "stage", "team_id",
    "opponent", "is_home", "goals_for", "goals_against", "result", "passes",
    "passes_completed", "pass_accuracy", "shots", "shots_on_target",
    "pressures", "duels", "duels_won", "possession", "corners", "yellow_cards",
    "red_cards", "fouls", "shots_off_target", "duels_lost", "duel_win_pct",
    "source_weight",
]


def source_weight(source: Column | str) -> Column:
    """Weight of a row by the source that reported it."""
    src = F.col(source) if isinstance(source, str) else source
    expr = None
    for name, weight in SOURCE_WEIGHTS.items():
        expr = (F.when(src == name, F.lit(weight)) if expr is None
                else expr.when(src == name, F.lit(weight)))
    return expr.otherwise(F.lit(UNKNOWN_SOURCE_WEIGHT))


def silver_matches(bronze_matches: DataFrame, team_names: DataFrame,
                   stage_names: DataFrame) -> DataFrame:
    """One clean row per tournament match id.

    ``bronze_matches`` are conformed event-feed rows that still carry
    ``landed_at``; of repeated ids the first-landed copy is kept.
    """
    matches = first_landed(bronze_matches).drop("landed_at")
    matches = resolve_names(matches, team_names, ["home_team", "away_team"])
    matches = resolve_names(matches, stage_names, ["stage"])
    return matches.select(
        *[F.coalesce("stadium", F.lit(NOT_GIVEN)).alias("stadium") if c == "stadium"
          else F.col(c) for c in MATCH_COLUMNS],
        (F.col("home_goals") - F.col("away_goals")).alias("goal_diff"),
        source_weight("source").alias("source_weight"),
    )


def valid_shots(shots: DataFrame) -> DataFrame:
    """Located, non-penalty shots within the possible distance (null play types kept)."""
    return (shots.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
            .filter(~F.col("play_type").eqNullSafe("Penalty"))
            .filter(F.col("distance") <= MAX_SHOT_DISTANCE))


def silver_shots(event_shots: DataFrame, team_names: DataFrame, stage_names: DataFrame,
                 body_part_names: DataFrame, play_type_names: DataFrame) -> DataFrame:
    """Clean shots: valid ones, canonical names, defaults, band and on-target flag."""
    shots = valid_shots(event_shots)
    shots = resolve_names(shots, team_names, ["home_team", "away_team", "team"])
    shots = resolve_names(shots, stage_names, ["stage"])
    shots = resolve_names(shots, body_part_names, ["body_part"])
    shots = resolve_names(shots, play_type_names, ["play_type"])
    defaults = {
        "body_part": F.coalesce("body_part", F.lit(NOT_GIVEN)),
        "play_type": F.coalesce("play_type", F.lit("open_play")),
        "technique": F.coalesce("technique", F.lit("Normal")),
    }
    return shots.select(
        *[defaults[c].alias(c) if c in defaults else F.col(c) for c in event_shots.columns],
        distance_band("distance").alias("distance_band"),
        F.when(F.col("outcome").isin("Goal", "Saved"), 1).otherwise(0)
        .cast("bigint").alias("on_target"),
    )


def silver_team_stats(team_stats: DataFrame, team_names: DataFrame,
                      stage_names: DataFrame) -> DataFrame:
    """Clean team-match statistics, one row per (match, canonical team).

    Names are mapped before de-duplication, so two spellings of one team in
    one match collapse to the first row by source order, home before away,
    then lowest goals.  A ``reported`` column, where there is one, is kept.
    """
    stats = resolve_names(team_stats, team_names, ["team", "opponent"])
    stats = resolve_names(stats, stage_names, ["stage"])
    zero = {c: F.coalesce(F.col(c), F.lit(0).cast(dict(stats.dtypes)[c])) for c in ZERO_FILLED_METRICS}
    filled = stats.select(
        *[zero[c].alias(c) if c in zero else F.col(c) for c in stats.columns])
    duels_win = F.when(
        F.col("duels") == 0, F.lit(0.0)
    ).otherwise(round_half_even(F.col("duels_won") / F.col("duels") * F.lit(100.0)))
    derived = filled.select(
        "*",
        (F.col("shots") - F.col("shots_on_target")).alias("shots_off_target"),
        (F.col("duels") - F.col("duels_won")).alias("duels_lost"),
        duels_win.alias("duel_win_pct"),
        source_weight("source").alias("source_weight"),
    )
    rank = None
    for name, pos in SOURCE_ORDER.items():
        rank = (F.when(F.col("source") == name, F.lit(pos)) if rank is None
                else rank.when(F.col("source") == name, F.lit(pos)))
    rank = rank.otherwise(F.lit(len(SOURCE_ORDER)))
    first = keep_first(
        derived, ["match_id", "team"],
        [rank, ~F.col("is_home"), *asc("goals_for"), *asc("goals_against")])
    return first.select(*SILVER_TEAM_STAT_COLUMNS, *[c for c in first.columns if c == REPORTED])


def silver_qualifiers(qualifiers: DataFrame, team_names: DataFrame) -> DataFrame:
    """Clean qualifier matches: canonical teams, default stadium, weight 0.5.

    Not deduplicated: a match present in both qualifier sources counts twice.
    """
    q = resolve_names(qualifiers, team_names, ["home_team", "away_team"])
    return q.select(
        *[F.coalesce("stadium", F.lit(NOT_GIVEN)).alias("stadium") if c == "stadium"
          else F.col(c) for c in MATCH_COLUMNS],
        (F.col("home_goals") - F.col("away_goals")).alias("goal_diff"),
        F.lit(SOURCE_WEIGHTS[RESULTS_CSV]).alias("source_weight"),
    )


def upcoming_fixtures(api_fixtures: DataFrame, team_names: DataFrame) -> DataFrame:
    """One row per fixture that no record shows as started: id, kickoff and canonical teams.

    When records of one fixture differ, the earliest kickoff counts.
    """
    not_started = F.coalesce(F.col("fixture.status.short") == "NS", F.lit(False))
    rows = api_fixtures.select(
        F.col("fixture.id").alias("fixture_id"), not_started.alias("open"),
        parse_iso_instant("fixture.date").alias("kickoff"),
        F.col("teams.home.name").alias("home_team"), F.col("teams.away.name").alias("away_team"))
    named = ["kickoff", "home_team", "away_team"]
    order = [t.alias(f"o{i}") for i, t in enumerate(t for c in named for t in asc(c))]
    first = (rows.filter(F.col("fixture_id").isNotNull()).groupBy("fixture_id")
             .agg(F.every("open").alias("open"), F.min(F.struct(*order, *named)).alias("row"))
             .filter("open").select("fixture_id", *[f"row.{c}" for c in named]))
    return resolve_names(first, team_names, ["home_team", "away_team"])


def team_perspective(matches: DataFrame) -> DataFrame:
    """Two team-centred rows per match: goals for / against and the result."""
    return two_sides(
        matches, ["match_id", "source", "year"],
        home={"is_home": F.lit(True), "team": F.col("home_team"),
              "opponent": F.col("away_team"), "goals_for": F.col("home_goals"),
              "goals_against": F.col("away_goals"), "result": F.col("home_result")},
        away={"is_home": F.lit(False), "team": F.col("away_team"),
              "opponent": F.col("home_team"), "goals_for": F.col("away_goals"),
              "goals_against": F.col("home_goals"),
              "result": invert_result("home_result")})


def distinct_teams(*match_tables: DataFrame) -> DataFrame:
    """Every distinct team name among home and away teams (no null, no 'nan')."""
    names = None
    for t in match_tables:
        part = t.select(F.explode(F.array("home_team", "away_team")).alias("team"))
        names = part if names is None else names.unionByName(part)
    return (names.filter(F.col("team").isNotNull() & (F.col("team") != "nan"))
            .distinct())


def merge_qualifier_matches(qualifiers: DataFrame) -> DataFrame:
    """One row per qualifier match, however often and by whom it was reported.

    Reports of the same day, home and away team are one match; without a date
    they also need the same id.  The results CSV comes before the fixture
    feed.  Scores conflict when two reports give different goals; a report
    without goals contradicts nothing.
    """
    day = F.to_date("match_date")
    rank = F.when(F.col("source") == RESULTS_CSV, 0).otherwise(1)
    first = F.min(F.struct(
        rank.alias("rank"), "match_id", *[t.alias(f"g{i}") for i, t in enumerate(
            [*asc("home_goals"), *asc("away_goals"), *asc("home_result")])],
        "source", "home_goals", "away_goals", "home_result"))
    differ = [F.min(c) != F.max(c) for c in ("home_goals", "away_goals")]
    merged = (qualifiers.withColumn("day", day)
              .groupBy("day", "home_team", "away_team", F.when(F.col("day").isNull(), F.col("match_id")).alias("undated"))
              .agg(first.alias("first"), F.count(F.lit(1)).alias("reports"),
                   F.count_distinct("source").alias("sources"),
                   *[F.coalesce(d, F.lit(False)).alias(f"differ{i}") for i, d in enumerate(differ)]))
    return merged.select(
        "first.match_id", F.col("day").alias("match_date"), "home_team", "away_team", "first.source",
        "first.home_goals", "first.away_goals", "first.home_result", "reports", "sources",
        (F.col("differ0") | F.col("differ1")).alias("score_conflict"))
