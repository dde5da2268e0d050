"""Gold: team dimension, match facts, standings and model feature tables.

Standings are exact grouped aggregates (partial per task, then final), so a
team that plays a large share of all matches costs no more than any other.
Means of already-rounded figures are summed exactly (decimal) before they are
rounded again, so partition order never flips a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    DRAW,
    LOSS,
    WIN,
    invert_result,
    mean_half_even,
    result_label,
    round_half_even,
    stage_code,
    stage_rank,
)
from touchline.operators.bronze import EVENT_FEED, FIXTURE_FEED, QUALIFIER_YEAR, REPORTED, RESULTS_CSV
from touchline.operators.common import broadcast_one_row, checked_broadcast, two_sides
from touchline.operators.silver import SILVER_MATCH_COLUMNS, team_perspective

#: Region given to a team the region table does not list.
UNKNOWN_REGION = "other"
#: Per-side statistics attached to every match fact row.
FACT_STATS = [
    "passes", "passes_completed", "pass_accuracy", "shots", "shots_on_target",
    "pressures", "duels_won", "possession",
]
#: Qualifier points percentage assumed for a team with no qualifier record.
DEFAULT_QUAL_POINTS_PCT = 50.0
#: Stage of a team that played no tournament match.
DEFAULT_STAGE = "group"

#: The nineteen outcome-model features, in training order.
MATCH_FEATURES = [
    "stage_code",
    "home_points_pct", "home_goals_for_pg", "home_goals_against_pg",
    "home_avg_shots", "home_pass_accuracy", "home_avg_pressures",
    "away_points_pct", "away_goals_for_pg", "away_goals_against_pg",
    "away_avg_shots", "away_pass_accuracy", "away_avg_pressures",
    "home_qual_points_pct", "away_qual_points_pct",
    "diff_points_pct", "diff_goals_for", "diff_shots", "diff_qual_points_pct",
]

BODY_PARTS = ["right_foot", "left_foot", "head", "no_touch"]
PLAY_TYPES = ["open_play", "corner", "free_kick", "kick_off"]
#: Shot-model inputs (indicator columns follow the body part / play type lists).
SHOT_FEATURES = (
    ["distance", "angle", "minute", "period", "under_pressure"]
    + [f"body_{b}" for b in BODY_PARTS] + ["body_other"]
    + [f"play_{p}" for p in PLAY_TYPES] + ["play_other"]
)


def team_dimension(teams: DataFrame, team_regions: DataFrame) -> DataFrame:
    """Each canonical team with its region ('other' when unlisted)."""
    regions = checked_broadcast(team_regions.select("team", "region").dropDuplicates(["team"]))
    return (teams.join(regions, "team", "left")
            .select("team", F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")))


def match_facts(matches: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Clean matches with eight statistics per side, missing values zero.

    Where home possession is unknown both sides get their share of the
    match's passes.
    """
    def side(is_home: bool, prefix: str) -> DataFrame:
        rows = team_stats.filter(F.col("is_home") == F.lit(is_home))
        return rows.select(F.col("match_id").alias(f"{prefix}match_id"),
                           *[F.col(s).alias(f"{prefix}{s}") for s in FACT_STATS])

    home, away = side(True, "home_"), side(False, "away_")
    joined = (matches.join(home, matches["match_id"] == home["home_match_id"], "left")
              .join(away, matches["match_id"] == away["away_match_id"], "left"))
    hp, ap = F.col("home_passes"), F.col("away_passes")
    total = hp + ap
    share_ok = hp.isNotNull() & ap.isNotNull() & (total != 0)
    estimate = F.col("home_possession").isNull()
    home_pos = F.when(estimate, F.when(share_ok, round_half_even(hp / total * F.lit(100.0))))\
        .otherwise(F.col("home_possession"))
    away_pos = F.when(estimate, F.when(share_ok, round_half_even(ap / total * F.lit(100.0))))\
        .otherwise(F.col("away_possession"))
    stat_cols = []
    for prefix, pos in (("home_", home_pos), ("away_", away_pos)):
        for s in FACT_STATS:
            value = pos if s == "possession" else F.col(f"{prefix}{s}")
            zero = F.lit(0.0) if s in ("pass_accuracy", "possession") else F.lit(0).cast("bigint")
            stat_cols.append(F.coalesce(value, zero).alias(f"{prefix}{s}"))
    return joined.select(*[matches[c] for c in SILVER_MATCH_COLUMNS], *stat_cols)


def _record(result_col: str = "result") -> list:
    r = F.col(result_col)
    return [
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(r == WIN, 1).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(r == DRAW, 1).otherwise(0)).cast("bigint").alias("draws"),
        F.sum(F.when(r == LOSS, 1).otherwise(0)).cast("bigint").alias("losses"),
    ]


def _points_pct(points, games) -> Column:
    return F.when(games == 0, F.lit(0.0)).otherwise(
        round_half_even(points / (games * F.lit(3)) * F.lit(100.0)))


def tournament_standings(team_stats: DataFrame, years: list[int] | None = None) -> DataFrame:
    """Per edition and team: record, points, goals, points % and mean statistics.

    Only event-feed rows count (matches whose event file landed).
    """
    rows = team_stats.filter(F.col("source") == EVENT_FEED)
    if years:
        rows = rows.filter(F.col("year").isin(*years))
    agg = rows.groupBy("year", "team").agg(
        *_record(),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        mean_half_even("passes").alias("avg_passes"),
        mean_half_even("pass_accuracy").alias("avg_pass_accuracy"),
        mean_half_even("shots").alias("avg_shots"),
        mean_half_even("shots_on_target").alias("avg_shots_on_target"),
        mean_half_even("pressures").alias("avg_pressures"),
        mean_half_even("duels_won").alias("avg_duels_won"),
    )
    points = F.col("wins") * 3 + F.col("draws")
    return agg.select(
        "year", "team", "games", "wins", "draws", "losses",
        points.cast("bigint").alias("points"),
        "goals_for", "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        _points_pct(points, F.col("games")).alias("points_pct"),
        "avg_passes", "avg_pass_accuracy", "avg_shots", "avg_shots_on_target",
        "avg_pressures", "avg_duels_won",
    )


def qualifier_standings(qualifiers: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Per qualifier team: record and means from team statistics.

    A team without statistics rows falls back to its match results, with
    all four means 0.
    """
    teams = (qualifiers.select(F.explode(F.array("home_team", "away_team")).alias("team"))
             .filter(F.col("team").isNotNull() & (F.col("team") != "nan")).distinct())
    stats = team_stats.filter(F.col("source").isin(RESULTS_CSV, FIXTURE_FEED))
    from_stats = stats.groupBy("team").agg(
        *_record(),
        F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"),
        mean_half_even("passes").alias("avg_passes"),
        mean_half_even("pass_accuracy").alias("avg_pass_accuracy"),
        mean_half_even("shots").alias("avg_shots"),
        mean_half_even("possession").alias("avg_possession"),
        F.lit(True).alias("has_stats"),
    )
    sides = team_perspective(qualifiers)
    from_results = sides.groupBy("team").agg(
        F.count(F.lit(1)).alias("r_games"),
        F.sum(F.when(F.col("result") == WIN, 1).otherwise(0)).cast("bigint").alias("r_wins"),
        F.sum(F.when(F.col("result") == DRAW, 1).otherwise(0)).cast("bigint").alias("r_draws"),
        F.sum("goals_for").cast("bigint").alias("r_goals_for"),
        F.sum("goals_against").cast("bigint").alias("r_goals_against"),
    )
    joined = teams.join(from_stats, "team", "left").join(from_results, "team", "left")
    has = F.col("has_stats").isNotNull()
    games = F.when(has, F.col("games")).otherwise(F.coalesce("r_games", F.lit(0).cast("bigint")))
    wins = F.when(has, F.col("wins")).otherwise(F.coalesce("r_wins", F.lit(0).cast("bigint")))
    draws = F.when(has, F.col("draws")).otherwise(F.coalesce("r_draws", F.lit(0).cast("bigint")))
    losses = F.when(has, F.col("losses")).otherwise(games - wins - draws)
    gf = F.when(has, F.col("goals_for")).otherwise(F.col("r_goals_for"))
    ga = F.when(has, F.col("goals_against")).otherwise(F.col("r_goals_against"))
    points = wins * 3 + draws

    def mean(c: str) -> Column:
        return F.when(has, F.col(c)).otherwise(F.lit(0.0)).alias(c)

    return joined.select(
        "team", games.alias("games"), wins.alias("wins"), draws.alias("draws"),
        losses.alias("losses"), points.cast("bigint").alias("points"),
        gf.alias("goals_for"), ga.alias("goals_against"),
        (gf - ga).alias("goal_diff"),
        _points_pct(points, games).alias("points_pct"),
        mean("avg_passes"), mean("avg_pass_accuracy"), mean("avg_shots"),
        mean("avg_possession"),
    )


def merged_qualifier_standings(merged: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Qualifier standings over merged matches, with means of reported statistics only.

    ``merged`` has one row per real match; ``team_stats`` are clean team rows with
    the ``reported`` column.  A mean is null when no match reported its figure.
    """
    sides = two_sides(
        merged, ["match_id"],
        home={"team": F.col("home_team"), "goals_for": F.col("home_goals"),
              "goals_against": F.col("away_goals"), "result": F.col("home_result")},
        away={"team": F.col("away_team"), "goals_for": F.col("away_goals"),
              "goals_against": F.col("home_goals"), "result": invert_result("home_result")}
    ).filter(F.col("team").isNotNull() & (F.col("team") != "nan"))
    records = sides.groupBy("team").agg(
        *_record(), F.sum("goals_for").cast("bigint").alias("goals_for"),
        F.sum("goals_against").cast("bigint").alias("goals_against"))
    figures = ["passes", "pass_accuracy", "shots", "possession"]
    means = (team_stats.join(sides.select("match_id", "team").distinct(), ["match_id", "team"], "left_semi")
             .groupBy("team").agg(*[
                 mean_half_even(F.when(F.array_contains(REPORTED, f), F.col(f))).alias(f"avg_{f}") for f in figures]))
    points = F.col("wins") * 3 + F.col("draws")
    return records.join(means, "team", "left").select(
        "team", "games", "wins", "draws", "losses", points.cast("bigint").alias("points"),
        "goals_for", "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
        _points_pct(points, F.col("games")).alias("points_pct"), *[f"avg_{f}" for f in figures])


def furthest_stage(teams: DataFrame, matches: DataFrame) -> DataFrame:
    """The furthest tournament stage each team reached ('group' if none)."""
    played = matches.select(
        F.explode(F.array("home_team", "away_team")).alias("team"), "stage")
    order = F.struct((-stage_rank("stage")).alias("r"),
                     F.col("stage").isNull().alias("n"), F.col("stage").alias("s"))
    best = played.groupBy("team").agg(F.min_by("stage", order).alias("furthest_stage"),
                                      F.lit(True).alias("played"))
    joined = teams.join(best, "team", "left")
    stage = F.when(F.col("played").isNull(), F.lit(DEFAULT_STAGE)).otherwise(F.col("furthest_stage"))
    return joined.select("team", stage.alias("furthest_stage"),
                         stage_rank(stage).alias("stage_rank"))


def shot_features(shots: DataFrame) -> DataFrame:
    """Model-ready shots: geometry, timing, pressure and one-hot categories."""
    rows = shots.filter(F.col("distance").isNotNull() & F.col("angle").isNotNull()
                        & F.col("minute").isNotNull() & F.col("period").isNotNull())
    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0).cast("bigint")

    body, play = F.col("body_part"), F.col("play_type")
    return rows.select(
        "event_id", "distance", "angle", "minute", "period",
        flag(F.col("under_pressure")).alias("under_pressure"),
        *[flag(body == b).alias(f"body_{b}") for b in BODY_PARTS],
        flag(~body.isin(*BODY_PARTS) | body.isNull()).alias("body_other"),
        *[flag(play == p).alias(f"play_{p}") for p in PLAY_TYPES],
        flag(~play.isin(*PLAY_TYPES) | play.isNull()).alias("play_other"),
        "is_goal", "provider_xg", "match_id", "year", "stage",
    )


def _side_features(prefix: str, points_pct, goals_for, goals_against, games, shots,
                   accuracy, pressures) -> list:
    per_game = F.greatest(games, F.lit(1))
    return [
        points_pct.cast("double").alias(f"{prefix}points_pct"),
        (goals_for / per_game).cast("double").alias(f"{prefix}goals_for_pg"),
        (goals_against / per_game).cast("double").alias(f"{prefix}goals_against_pg"),
        shots.cast("double").alias(f"{prefix}avg_shots"),
        accuracy.cast("double").alias(f"{prefix}pass_accuracy"),
        pressures.cast("double").alias(f"{prefix}avg_pressures"),
    ]


def tournament_match_features(matches: DataFrame, standings: DataFrame,
                              qual_standings: DataFrame) -> DataFrame:
    """The nineteen outcome features and label for each tournament match.

    Both sides need a standings row for the match's edition; a side without
    a qualifier record gets 50.0.  The standings include the match itself.
    """
    def side(prefix: str) -> DataFrame:
        return standings.select(
            F.col("year").alias(f"{prefix}year"), F.col("team").alias(f"{prefix}team"),
            *[F.col(c).alias(f"{prefix}{c}") for c in
              ("points_pct", "goals_for", "goals_against", "games", "avg_shots",
               "avg_pass_accuracy", "avg_pressures")])

    def qual(prefix: str) -> DataFrame:
        return qual_standings.select(F.col("team").alias(f"{prefix}qteam"),
                                     F.col("points_pct").alias(f"{prefix}qpct"))

    h, a, hq, aq = side("h_"), side("a_"), qual("h_"), qual("a_")
    m = matches.select("match_id", "year", "stage", "home_team", "away_team", "home_result")
    j = (m.join(h, (m["year"] == h["h_year"]) & (m["home_team"] == h["h_team"]), "inner")
         .join(a, (m["year"] == a["a_year"]) & (m["away_team"] == a["a_team"]), "inner")
         .join(hq, m["home_team"] == hq["h_qteam"], "left")
         .join(aq, m["away_team"] == aq["a_qteam"], "left"))
    hqp = F.coalesce("h_qpct", F.lit(DEFAULT_QUAL_POINTS_PCT))
    aqp = F.coalesce("a_qpct", F.lit(DEFAULT_QUAL_POINTS_PCT))
    c = F.col
    return j.select(
        "match_id", "year",
        stage_code("stage").alias("stage_code"),
        *_side_features("home_", c("h_points_pct"), c("h_goals_for"), c("h_goals_against"),
                        c("h_games"), c("h_avg_shots"), c("h_avg_pass_accuracy"),
                        c("h_avg_pressures")),
        *_side_features("away_", c("a_points_pct"), c("a_goals_for"), c("a_goals_against"),
                        c("a_games"), c("a_avg_shots"), c("a_avg_pass_accuracy"),
                        c("a_avg_pressures")),
        hqp.alias("home_qual_points_pct"), aqp.alias("away_qual_points_pct"),
        (c("h_points_pct") - c("a_points_pct")).cast("double").alias("diff_points_pct"),
        (c("h_goals_for") - c("a_goals_for")).cast("double").alias("diff_goals_for"),
        (c("h_avg_shots") - c("a_avg_shots")).cast("double").alias("diff_shots"),
        (hqp - aqp).alias("diff_qual_points_pct"),
        result_label("home_result").alias("label"),
    )


def qualifier_match_features(qualifiers: DataFrame, qual_standings: DataFrame) -> DataFrame:
    """Outcome features for qualifier matches from qualifier standings alone.

    Qualifier figures fill the tournament slots; stage 1, pressures 0,
    year of the campaign, weight 0.5.  The goals difference is per game here.
    """
    def side(prefix: str) -> DataFrame:
        return qual_standings.select(
            F.col("team").alias(f"{prefix}team"),
            *[F.col(c).alias(f"{prefix}{c}") for c in
              ("points_pct", "goals_for", "goals_against", "games", "avg_shots",
               "avg_pass_accuracy")])

    h, a = side("h_"), side("a_")
    m = qualifiers.select("match_id", "home_team", "away_team", "home_result")
    j = (m.join(h, m["home_team"] == h["h_team"], "inner")
         .join(a, m["away_team"] == a["a_team"], "inner"))
    c = F.col
    zero = F.lit(0.0)
    home = _side_features("home_", c("h_points_pct"), c("h_goals_for"), c("h_goals_against"),
                          c("h_games"), c("h_avg_shots"), c("h_avg_pass_accuracy"), zero)
    away = _side_features("away_", c("a_points_pct"), c("a_goals_for"), c("a_goals_against"),
                          c("a_games"), c("a_avg_shots"), c("a_avg_pass_accuracy"), zero)
    h_pg = c("h_goals_for") / F.greatest(c("h_games"), F.lit(1))
    a_pg = c("a_goals_for") / F.greatest(c("a_games"), F.lit(1))
    return j.select(
        "match_id", F.lit(QUALIFIER_YEAR).cast("bigint").alias("year"),
        F.lit(1.0).alias("stage_code"), *home, *away,
        c("h_points_pct").cast("double").alias("home_qual_points_pct"),
        c("a_points_pct").cast("double").alias("away_qual_points_pct"),
        (c("h_points_pct") - c("a_points_pct")).cast("double").alias("diff_points_pct"),
        (h_pg - a_pg).cast("double").alias("diff_goals_for"),
        (c("h_avg_shots") - c("a_avg_shots")).cast("double").alias("diff_shots"),
        (c("h_points_pct") - c("a_points_pct")).cast("double").alias("diff_qual_points_pct"),
        result_label("home_result").alias("label"),
        F.lit(0.5).alias("weight"),
    )


#: Row weight of tournament matches in outcome training.
TOURNAMENT_WEIGHT = 0.8


def outcome_training_set(tournament: DataFrame, qualifier: DataFrame | None) -> DataFrame:
    """Weighted outcome training rows: tournament (0.8) then qualifier (0.5).

    Null features become 0; ``class_index`` orders labels as text
    (-1 loss 0, 0 draw 1, 1 win 2).
    """
    t = tournament.select("*", F.lit(TOURNAMENT_WEIGHT).alias("weight"),
                          F.lit("tournament").alias("origin"))
    rows = t
    if qualifier is not None:
        rows = t.unionByName(qualifier.select("*", F.lit("qualifier").alias("origin")))
    class_index = (F.when(F.col("label") == -1, 0).when(F.col("label") == 0, 1)
                   .when(F.col("label") == 1, 2)).cast("bigint")
    return rows.select(
        "match_id", "year",
        *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in MATCH_FEATURES],
        "label", "weight", "origin", class_index.alias("class_index"))


#: Side statistics assumed when a team's standings row lacks them (prediction time).
PREDICTION_DEFAULTS = {"avg_shots": 10.0, "avg_pass_accuracy": 75.0, "avg_pressures": 20.0}

def pairing_features(standings: DataFrame, qual_standings: DataFrame) -> DataFrame:
    """Outcome features for every ordered pair of distinct teams of the latest edition.

    The pairs are the requested output: one edition's teams (a few dozen in
    any tournament) paired by an equi-join on the edition year.
    """
    latest = standings.agg(F.max("year").alias("year"))
    teams = standings.join(broadcast_one_row(latest), "year", "inner")
    qual = qual_standings.select(F.col("team").alias("q_team"),
                                 F.col("points_pct").alias("q_pct"))
    sides = teams.join(qual, teams["team"] == qual["q_team"], "left").select(
        "year", "team", "points_pct", "goals_for", "goals_against", "games",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in PREDICTION_DEFAULTS.items()],
        F.coalesce("q_pct", F.lit(DEFAULT_QUAL_POINTS_PCT)).alias("qual_pct"))

    def side(prefix: str) -> DataFrame:
        return sides.select(*[F.col(c).alias(f"{prefix}{c}") for c in sides.columns])

    h, a = side("h_"), side("a_")
    pairs = h.join(a, (h["h_year"] == a["a_year"]) & (h["h_team"] != a["a_team"]), "inner")
    c = F.col
    return pairs.select(
        c("h_team").alias("home_team"), c("a_team").alias("away_team"),
        F.lit(1.0).alias("stage_code"),
        *_side_features("home_", c("h_points_pct"), c("h_goals_for"), c("h_goals_against"),
                        c("h_games"), c("h_avg_shots"), c("h_avg_pass_accuracy"),
                        c("h_avg_pressures")),
        *_side_features("away_", c("a_points_pct"), c("a_goals_for"), c("a_goals_against"),
                        c("a_games"), c("a_avg_shots"), c("a_avg_pass_accuracy"),
                        c("a_avg_pressures")),
        c("h_qual_pct").cast("double").alias("home_qual_points_pct"),
        c("a_qual_pct").cast("double").alias("away_qual_points_pct"),
        (c("h_points_pct") - c("a_points_pct")).cast("double").alias("diff_points_pct"),
        (c("h_goals_for") - c("a_goals_for")).cast("double").alias("diff_goals_for"),
        (c("h_avg_shots") - c("a_avg_shots")).cast("double").alias("diff_shots"),
        (c("h_qual_pct") - c("a_qual_pct")).cast("double").alias("diff_qual_points_pct"))


#: Figures of a team's match whose mean is a feature, by feature name.
_PRIOR_MEANS = {"avg_shots": "shots", "pass_accuracy": "pass_accuracy", "avg_pressures": "pressures"}


def prior_match_features(matches: DataFrame, team_stats: DataFrame, qualifiers: DataFrame) -> DataFrame:
    """Outcome features of each tournament match from what its teams had done before.

    No feature depends on this or any later match.  Both sides' questions are
    sorted in between the matches that answer them, and running totals give
    every question the sums over its team's earlier matches.  A side without
    earlier matches has null features, one without qualifiers before the
    match's day 50.0 for those.
    """
    from touchline.operators.scan import running_totals

    def points(result: str) -> Column:
        return F.when(F.col(result) == WIN, 3).when(F.col(result) == DRAW, 1).otherwise(0)

    values = {"n": F.lit(1), "points": points("result"),
              "goals_for_pg": F.coalesce("goals_for", F.lit(0)),
              "goals_against_pg": F.coalesce("goals_against", F.lit(0))}
    for name, c in _PRIOR_MEANS.items():
        values[name] = F.coalesce(F.col(c), F.lit(0))
        values[f"{name}_n"] = F.col(c).isNotNull().cast("int")
    qualifying = ["qual_n", "qual_points"]
    totals = [*values, *qualifying]

    def rows(df: DataFrame, step: int, match_id, given: dict[str, Column]) -> DataFrame:
        return df.filter(F.col("team").isNotNull() & F.col("match_date").isNotNull()).select(
            "team", "match_date", F.lit(step).alias("step"), match_id.alias("match_id"),
            *[given.get(t, F.lit(0)).cast("double").alias(f"v_{t}") for t in totals])

    asked = matches.select("match_id", "match_date", F.explode(F.array("home_team", "away_team")).alias("team"))
    played = team_stats.filter(F.col("source") == EVENT_FEED).join(
        matches.select("match_id", "match_date"), "match_id")
    qualified = two_sides(qualifiers, ["match_date"],
                          home={"team": F.col("home_team"), "result": F.col("home_result")},
                          away={"team": F.col("away_team"), "result": invert_result("home_result")})
    qualified = qualified.groupBy("team", "match_date").agg(
        F.count(F.lit(1)).alias("qn"), F.sum(points("result")).alias("qp"))
    # On one day: matches by id, each after the question about it; qualifiers last.
    timeline = (rows(asked.distinct(), 0, F.col("match_id"), {}).withColumn("asks", F.lit(True))
                .unionByName(rows(played, 0, F.col("match_id"), values).withColumn("asks", F.lit(False)))
                .unionByName(rows(qualified, 1, F.lit(""), {"qual_n": F.col("qn"), "qual_points": F.col("qp")})
                             .withColumn("asks", F.lit(False))))
    before = running_totals(timeline, ["team"], ["match_date", "step", "match_id", F.col("asks").desc()],
                            {t: f"v_{t}" for t in totals}).filter("asks")

    def side(prefix: str) -> DataFrame:
        c = F.col

        def per(total: str, count: str) -> Column:
            return F.when(c(count) > 0, c(total) / c(count))

        return before.select(
            c("match_id"), c("team").alias(f"{prefix}team"),
            (per("points", "n") / 3 * 100).alias(f"{prefix}points_pct"),
            *[per(t, "n").alias(prefix + t) for t in ("goals_for_pg", "goals_against_pg")],
            *[per(t, f"{t}_n").alias(prefix + t) for t in _PRIOR_MEANS],
            (per("qual_points", "qual_n") / 3 * 100).alias(f"{prefix}qual"))

    joined = (matches.join(side("home_"), ["match_id", "home_team"], "left")
              .join(side("away_"), ["match_id", "away_team"], "left"))
    features = ["points_pct", "goals_for_pg", "goals_against_pg", *_PRIOR_MEANS]
    home_qual, away_qual = (F.coalesce(q, F.lit(DEFAULT_QUAL_POINTS_PCT)) for q in ("home_qual", "away_qual"))

    def difference(c: str) -> Column:
        return F.col(f"home_{c}") - F.col(f"away_{c}")

    return joined.select(
        "match_id", "year", stage_code("stage").alias("stage_code"),
        *[f"home_{f}" for f in features], *[f"away_{f}" for f in features],
        home_qual.alias("home_qual_points_pct"), away_qual.alias("away_qual_points_pct"),
        difference("points_pct").alias("diff_points_pct"), difference("goals_for_pg").alias("diff_goals_for"),
        difference("avg_shots").alias("diff_shots"), (home_qual - away_qual).alias("diff_qual_points_pct"),
        result_label("home_result").alias("label"))
