"""Data-quality and coverage reports over raw and clean tables.

Every report is a grouped aggregate; lists of sources, bands or classes
that must appear even when empty come from a small literal table that the
aggregate is joined onto.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import round_half_even, xg_band
from touchline.functions.core import null_of
from touchline.operators.bronze import (
    EVENT_FEED,
    FIXTURE_FEED,
    RESULTS_CSV,
    distinct_events,
    is_shot,
    team_entry,
)
from touchline.operators.common import asc, checked_broadcast, keep_first, two_sides

SOURCES = [EVENT_FEED, RESULTS_CSV, FIXTURE_FEED]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def shot_summary(shots: DataFrame) -> DataFrame:
    """Shots, goals, conversion % and mean distance per edition and overall.

    The overall row has a null year; both levels come from one rollup, so
    the table is scanned once.
    """
    agg = shots.rollup("year").agg(
        F.count(F.lit(1)).alias("shots"),
        F.sum("is_goal").cast("bigint").alias("goals"),
        F.avg("distance").alias("avg_distance"),
        F.grouping("year").alias("overall"))
    return agg.select(
        F.when(F.col("overall") == 1, null_of("bigint")).otherwise(F.col("year")).alias("year"),
        "shots", "goals",
        F.when(F.col("shots") > 0, round_half_even(F.col("goals") / F.col("shots") * F.lit(100.0)))
        .alias("conversion_pct"),
        "avg_distance")


def xg_band_summary(shots: DataFrame) -> DataFrame:
    """Shots, goals, goal rate and mean provider xG per xG band."""
    rows = shots.filter(F.col("provider_xg").isNotNull())
    return (rows.groupBy(xg_band("provider_xg").alias("band"))
            .agg(F.count(F.lit(1)).alias("shots"),
                 F.sum("is_goal").cast("bigint").alias("goals"),
                 F.avg("provider_xg").alias("avg_xg"))
            .select("band", "shots", "goals",
                    (F.col("goals") / F.col("shots")).alias("goal_rate"), "avg_xg"))


def source_coverage(matches: DataFrame, qualifiers: DataFrame, team_stats: DataFrame) -> DataFrame:
    """Per source and in total: clean matches, stat rows, distinct teams, mean passes."""
    spark = matches.sparkSession
    all_matches = matches.select("source").unionByName(qualifiers.select("source"))
    match_counts = all_matches.rollup("source").agg(
        F.count(F.lit(1)).alias("matches"), F.grouping("source").alias("g"))
    stat_counts = team_stats.rollup("source").agg(
        F.count(F.lit(1)).alias("stat_rows"),
        F.count_distinct("team").alias("distinct_teams"),
        F.avg("passes").alias("avg_passes"),
        F.grouping("source").alias("g"))
    # One row per known source plus the total (g = 1), present or not.
    frame = spark.createDataFrame(
        [(s, 0) for s in SOURCES] + [(None, 1)], "source string, g int")

    def on(other: DataFrame):
        return (frame["g"] == other["g"]) & frame["source"].eqNullSafe(other["source"])

    mc = match_counts.alias("mc")
    sc = stat_counts.alias("sc")
    # Rollups over the source column: at most one row per source plus the total.
    joined = (frame.join(F.broadcast(mc), on(mc), "left")
              .join(F.broadcast(sc), on(sc), "left"))
    return joined.select(
        frame["source"],
        F.coalesce(F.col("mc.matches"), F.lit(0).cast("bigint")).alias("matches"),
        F.coalesce(F.col("sc.stat_rows"), F.lit(0).cast("bigint")).alias("stat_rows"),
        F.coalesce(F.col("sc.distinct_teams"), F.lit(0).cast("bigint")).alias("distinct_teams"),
        F.col("sc.avg_passes").alias("avg_passes"))


def fixture_status_counts(api_fixtures: DataFrame, feed_manifest: DataFrame) -> DataFrame:
    """Total and finished fixtures per confederation file."""
    counts = api_fixtures.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("fixtures"),
        _count_if(F.col("fixture.status.short") == "FT").alias("finished"))
    manifest = checked_broadcast(
        feed_manifest.select("file_name", "confederation").dropDuplicates(["file_name"]))
    return counts.join(manifest, "file_name", "left").select(
        "file_name", "confederation", "fixtures", "finished")


def class_balance(shot_features: DataFrame, outcome_rows: DataFrame) -> DataFrame:
    """Count and share of each label in the shot and outcome training sets."""
    shots = shot_features.groupBy(F.col("is_goal").cast("bigint").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit("shots"))
    outcomes = outcome_rows.groupBy(F.col("label").cast("bigint").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")).withColumn("dataset", F.lit("outcomes"))
    counts = shots.unionByName(outcomes)
    # At most a handful of rows per data set: the window is over the counts.
    total = F.sum("rows").over(Window.partitionBy("dataset"))
    return counts.select("dataset", "label", "rows", (F.col("rows") / total).alias("share"))


def raw_integrity_report(feed_manifest: DataFrame, feed_matches: DataFrame,
                         match_events: DataFrame, csv_results: DataFrame,
                         api_fixtures: DataFrame) -> DataFrame:
    """Per expected raw file: landed or not, records, distinct teams, shots."""
    def team_names(df: DataFrame, key: list, home: Column, away: Column) -> DataFrame:
        return (df.select(*key, F.explode(F.array(home, away)).alias("team"))
                .filter(F.col("team").isNotNull())
                .groupBy(*key).agg(F.count_distinct("team").alias("distinct_teams")))

    fm_records = feed_matches.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    fm_teams = team_names(feed_matches, ["file_name"], F.col("home_team.home_team_name"),
                          F.col("away_team.away_team_name"))
    file_matches = feed_matches.select("file_name", "match_id").distinct()
    shot_ids = distinct_events(match_events, ["match_id", "id"],
                               F.col("type.name") == "Shot")
    fm_shots = (file_matches.join(shot_ids, "match_id", "inner")
                .groupBy("file_name").agg(F.count(F.lit(1)).alias("shots")))
    event_files = (fm_records.join(fm_teams, "file_name", "left")
                   .join(fm_shots, "file_name", "left")
                   .withColumn("source", F.lit(EVENT_FEED)))

    fx_records = api_fixtures.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    fx_teams = team_names(api_fixtures, ["file_name"], F.col("teams.home.name"),
                          F.col("teams.away.name"))
    fixture_files = (fx_records.join(fx_teams, "file_name", "left")
                     .withColumn("shots", null_of("bigint"))
                     .withColumn("source", F.lit(FIXTURE_FEED)))

    csv_records = csv_results.agg(F.count(F.lit(1)).alias("records"))
    csv_teams = (csv_results.select(F.explode(F.array("home_team", "away_team")).alias("team"))
                 .filter(F.col("team").isNotNull())
                 .agg(F.count_distinct("team").alias("distinct_teams")))
    csv_all = (csv_records.select(F.lit(RESULTS_CSV).alias("source"), "records")
               .join(csv_teams.select(F.lit(RESULTS_CSV).alias("source"), "distinct_teams"),
                     "source", "left"))

    per_file = event_files.unionByName(fixture_files).select(
        "source", "file_name", "records", "distinct_teams", "shots")
    manifest = feed_manifest.select("file_name", "source")
    by_file = manifest.join(per_file, ["source", "file_name"], "left")
    with_csv = by_file.join(csv_all.withColumnRenamed("records", "csv_records")
                            .withColumnRenamed("distinct_teams", "csv_teams"),
                            "source", "left")
    is_csv = F.col("source") == RESULTS_CSV
    records = F.coalesce(F.when(is_csv, F.col("csv_records")).otherwise(F.col("records")),
                         F.lit(0).cast("bigint"))
    teams = F.coalesce(F.when(is_csv, F.col("csv_teams")).otherwise(F.col("distinct_teams")),
                       F.lit(0).cast("bigint"))
    shots = F.when(F.col("source") == EVENT_FEED,
                   F.coalesce(F.col("shots"), F.lit(0).cast("bigint")))
    return with_csv.select(
        "file_name", "source", (records > 0).alias("present"), records.alias("records"),
        teams.alias("distinct_teams"), shots.cast("bigint").alias("shots"))


def fixture_summary(api_fixtures: DataFrame) -> DataFrame:
    """One flat line per fixture-feed record of any status."""
    stats = F.col("statistics")
    return api_fixtures.select(
        F.col("fixture.id").alias("fixture_id"), "file_name",
        F.col("fixture.date").alias("fixture_date"),
        F.col("fixture.status.long").alias("status_long"),
        F.col("teams.home.name").alias("home_team"),
        F.col("teams.away.name").alias("away_team"),
        F.col("goals.home").alias("home_goals"), F.col("goals.away").alias("away_goals"),
        F.when(stats.isNull(), null_of("bigint")).otherwise(F.size(stats).cast("bigint"))
        .alias("stats_blocks"))


def pending_event_files(feed_matches: DataFrame, match_events: DataFrame) -> DataFrame:
    """Tournament matches whose event file has not landed, with their match file."""
    landed = match_events.select("match_id").distinct()
    missing = feed_matches.join(landed, "match_id", "left_anti")
    first = keep_first(missing.select("match_id", "file_name", "landed_at"), ["match_id"],
                       [*asc("landed_at"), *asc("file_name")])
    return first.select("match_id", "file_name")


def _match_sides(matches: DataFrame, shots: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Two rows per match with the totals of the side's own and its opponent's shots.

    A match's shot totals (one entry per team) are joined to it together, so
    both sides find their own and the opponent's in one pass over the shots.
    """
    per_match = (shots.groupBy("match_id", "team_id").agg(*[total.alias(name) for name, total in totals.items()])
                 .groupBy("match_id")
                 .agg(F.collect_list(F.struct("team_id", *totals)).alias("teams")))
    sides = two_sides(
        matches.join(per_match, "match_id", "left"), ["match_id", "match_date", "teams"],
        home={"is_home": F.lit(True), "team_id": F.col("home_team_id"),
              "team": F.col("home_team"), "opp_id": F.col("away_team_id")},
        away={"is_home": F.lit(False), "team_id": F.col("away_team_id"),
              "team": F.col("away_team"), "opp_id": F.col("home_team_id")})
    return sides.select("match_id", "is_home", "team_id", "team", "match_date",
                        team_entry("teams", "team_id").alias("own"), team_entry("teams", "opp_id").alias("opponent"))


def _or_none(column: str, none: int | float) -> Column:
    """A total, or zero where there were no shots."""
    kind = "double" if isinstance(none, float) else "bigint"
    return F.coalesce(column, F.lit(none).cast(kind))


def match_xg(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Per match and side: shots, xG for and xG against from shots' provider xG."""
    totals = {"shots": F.count(F.lit(1)), "xg": F.sum("provider_xg")}
    return _match_sides(matches, shots, totals).select(
        "match_id", "is_home", "team_id", "team", "match_date", _or_none("own.shots", 0).alias("shots"),
        _or_none("own.xg", 0.0).alias("xg"), _or_none("opponent.xg", 0.0).alias("xga"))


def model_match_xg(matches: DataFrame, shots: DataFrame) -> DataFrame:
    """Per match and side: shots, goals, xG for and against; ``shots`` has each shot's xg and is_goal."""
    totals = {"shots": F.count(F.lit(1)), "goals": F.sum("is_goal"), "xg": F.sum("xg")}
    return _match_sides(matches, shots, totals).select(
        "match_id", "is_home", "team_id", "team", _or_none("own.shots", 0).alias("shots"),
        _or_none("own.goals", 0).alias("goals"), _or_none("own.xg", 0.0).alias("xg"),
        _or_none("opponent.xg", 0.0).alias("xga"))


def prior_xg_form(match_xg_rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Each side's mean xG and xGA over that team's earlier matches only.

    Earlier = before in (match_date, match_id) order, across editions.  The
    running sums are range-partitioned, so a team that plays a large share
    of all matches is spread over many tasks.
    """
    from touchline.operators.scan import running_totals

    keyed = (match_xg_rows.filter(F.col("team_id").isNotNull())
             .groupBy("team_id", "match_date", "match_id")
             .agg(F.count(F.lit(1)).alias("g"), F.sum("xg").alias("sxg"),
                  F.sum("xga").alias("sxga")))
    prior = running_totals(
        keyed, ["team_id"], [F.col("match_date").asc_nulls_last(), F.col("match_id")],
        {"p_games": F.col("g"), "p_xg": F.col("sxg"), "p_xga": F.col("sxga")})

    def side(prefix: str) -> DataFrame:
        return prior.select(
            F.col("match_id").alias(f"{prefix}match"), F.col("team_id").alias(f"{prefix}team"),
            F.col("p_games").cast("bigint").alias(f"{prefix}games"),
            F.when(F.col("p_games") > 0, F.col("p_xg") / F.col("p_games")).alias(f"{prefix}xg"),
            F.when(F.col("p_games") > 0, F.col("p_xga") / F.col("p_games")).alias(f"{prefix}xga"))

    h, a = side("h_"), side("a_")
    m = matches.select("match_id", "home_team_id", "away_team_id")
    j = (m.join(h, (m["match_id"] == h["h_match"]) & (m["home_team_id"] == h["h_team"]), "left")
         .join(a, (m["match_id"] == a["a_match"]) & (m["away_team_id"] == a["a_team"]), "left"))
    return j.select(
        "match_id",
        F.coalesce("h_games", F.lit(0).cast("bigint")).alias("home_prior_games"),
        F.col("h_xg").alias("home_prior_xg"), F.col("h_xga").alias("home_prior_xga"),
        F.coalesce("a_games", F.lit(0).cast("bigint")).alias("away_prior_games"),
        F.col("a_xg").alias("away_prior_xg"), F.col("a_xga").alias("away_prior_xga"))


def match_report(matches: DataFrame, shots: DataFrame, event_stats: DataFrame) -> DataFrame:
    """Score, possession, shots and expected goals of both sides of every match.

    Possession is a side's share of the passes.  What is unknown stays null:
    all three figures when a match has no events, possession also when it has
    no passes.
    """
    home = F.col("is_home")
    passes = event_stats.groupBy("match_id").agg(
        F.sum(F.when(home, F.col("passes"))).alias("home_passes"),
        F.sum(F.when(~home, F.col("passes"))).alias("away_passes"))
    figures = match_xg(matches, shots).groupBy("match_id").agg(*[
        F.max(F.when(home if side == "home" else ~home, F.col(c))).alias(f"{side}_{c}")
        for c in ("shots", "xg") for side in ("home", "away")])
    known = F.col("home_passes").isNotNull()
    total = F.col("home_passes") + F.col("away_passes")

    def possession(side: str) -> Column:
        share = round_half_even(F.col(f"{side}_passes") / total * F.lit(100.0))
        return F.when(total > 0, share).alias(f"{side}_possession")

    return (matches.join(figures, "match_id").join(passes, "match_id", "left")
            .select("match_id", "year", "match_date", "stage", "home_team", "away_team",
                    "home_goals", "away_goals", possession("home"), possession("away"),
                    *[F.when(known, F.col(c)).alias(c)
                      for c in ("home_shots", "away_shots", "home_xg", "away_xg")]))


def player_finishing(shots: DataFrame, match_events: DataFrame) -> DataFrame:
    """Per player and team: shots, goals, expected goals and goals beyond expectation.

    ``goals_above_xg`` covers only the shots whose expected goals are known.
    """
    players = distinct_events(match_events, ["match_id", "id", F.col("player.id").alias("player_id")],
                              is_shot() & F.col("player.id").isNotNull())
    players = players.select(F.col("match_id").cast("string").alias("match_id"),
                             F.col("id").alias("event_id"), "player_id")
    return (shots.join(players, ["match_id", "event_id"])
            .groupBy("player_id", "team_id").agg(
                F.min("player").alias("player"), F.min("team").alias("team"),
                F.count(F.lit(1)).alias("shots"), F.sum("is_goal").alias("goals"),
                F.coalesce(F.sum("provider_xg"), F.lit(0.0)).alias("xg"),
                F.coalesce(F.sum(F.col("is_goal") - F.col("provider_xg")), F.lit(0.0))
                .alias("goals_above_xg")))
