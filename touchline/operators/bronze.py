"""Bronze: flatten and type the raw provider records.

Nothing is deduplicated here; repeats in the raw data stay repeated.  The
only exception is inside an event file, where a file landed twice repeats
every event id, and counts are taken over distinct ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import (
    edition_year,
    invert_result,
    parse_iso_instant,
    parse_strict_date,
    parse_timestamp_any,
    result_from_letter,
    round_half_even,
    safe_double,
    safe_long,
    score_result,
    shot_angle,
    shot_distance,
    zero_as_null,
)
from touchline.functions.core import null_of
from touchline.operators.common import asc, checked_broadcast, keep_first, two_sides

EVENT_FEED, RESULTS_CSV, FIXTURE_FEED = "event_feed", "results_csv", "fixture_feed"
TOURNAMENT = "World Cup"
QUALIFIERS = "World Cup Qualifiers"
#: Year given to every qualifier match of the current campaign.
QUALIFIER_YEAR = 2026
#: League names that mark qualifier lines in the results CSV (any case).
QUALIFIER_LEAGUE = "world cup - qualification"
QUALIFIER_SEASON = "2026"
#: Date formats accepted in the results CSV, tried in this order.
CSV_DATE_FORMATS = ("yyyy-MM-dd HH:mm", "yyyy-MM-dd", "dd/MM/yyyy")
#: Fixture statuses that count as finished.
FINISHED_STATUSES = ("FT",)

MATCH_COLUMNS = [
    "match_id", "source", "competition", "year", "match_date", "home_team",
    "away_team", "home_team_id", "away_team_id", "home_goals", "away_goals",
    "home_result", "stage", "stadium",
]

SHOT_COLUMNS = [
    "event_id", "match_id", "source", "year", "stage", "home_team", "away_team",
    "team", "team_id", "player", "minute", "period", "x", "y", "distance",
    "angle", "under_pressure", "provider_xg", "body_part", "play_type",
    "technique", "outcome", "is_goal",
]

EVENT_STAT_COLUMNS = [
    "match_id", "team_id", "source", "competition", "year", "stage", "team",
    "opponent", "is_home", "goals_for", "goals_against", "result", "passes",
    "passes_completed", "pass_accuracy", "shots", "shots_on_target",
    "pressures", "duels", "duels_won",
]

#: Columns of the bronze team_stats table (and of the CSV and fixture parts).
TEAM_STAT_COLUMNS = [
    "match_id", "is_home", "source", "competition", "year", "stage", "team_id",
    "team", "opponent", "goals_for", "goals_against", "result", "passes",
    "passes_completed", "pass_accuracy", "shots", "shots_on_target",
    "pressures", "duels", "duels_won", "possession", "corners", "yellow_cards",
    "red_cards", "fouls",
]

#: Team statistic -> (results-CSV column suffix, is a count).
CSV_STAT_SOURCES = {
    "passes": ("passes_total", True),
    "passes_completed": ("passes_successful", True),
    "pass_accuracy": ("passes_pct", False),
    "shots": ("shots_total", True),
    "shots_on_target": ("shots_on_target", True),
    "duels": ("duels_won", True),
    "duels_won": ("duels_won", True),
    "possession": ("possession_pct", False),
    "corners": ("corners", True),
    "yellow_cards": ("yellow_cards", True),
    "red_cards": ("red_cards", True),
    "fouls": ("fouls_committed", True),
}

#: Events among which one task looks for repeated ones, about.
EVENTS_PER_PART = 500_000

_DOUBLE_STATS = {"pass_accuracy", "possession"}


# --- event feed ---------------------------------------------------------------

def first_match_records(feed_matches: DataFrame) -> DataFrame:
    """One feed record per match id: the earliest landed, then lowest scores.

    A match re-pulled with a corrected score, or landed twice, keeps the copy
    that landed first; among copies landed together the lowest home score,
    then away score (nulls last) wins.
    """
    return keep_first(
        feed_matches, ["match_id"],
        [*asc("landed_at"), *asc("home_score"), *asc("away_score")])


def conform_event_matches(feed_matches: DataFrame, keep_landed_at: bool = False) -> DataFrame:
    """Event-feed match records as the fourteen typed match columns.

    With ``keep_landed_at`` the landing time is carried along, so that a
    later layer can still keep the first-landed copy of each match.
    """
    extra = [F.col("landed_at")] if keep_landed_at else []
    return feed_matches.select(
        F.col("match_id").cast("string").alias("match_id"),
        F.lit(EVENT_FEED).alias("source"),
        F.lit(TOURNAMENT).alias("competition"),
        edition_year("file_name").alias("year"),
        parse_strict_date("match_date").alias("match_date"),
        F.col("home_team.home_team_name").alias("home_team"),
        F.col("away_team.away_team_name").alias("away_team"),
        F.col("home_team.home_team_id").alias("home_team_id"),
        F.col("away_team.away_team_id").alias("away_team_id"),
        F.col("home_score").cast("bigint").alias("home_goals"),
        F.col("away_score").cast("bigint").alias("away_goals"),
        score_result("home_score", "away_score").alias("home_result"),
        F.col("competition_stage.name").alias("stage"),
        F.col("stadium.name").alias("stadium"),
        *extra,
    )


def match_landings(feed_matches: DataFrame) -> DataFrame:
    """When each conformed match row first landed, by match id and a hash of the row."""
    rows = conform_event_matches(feed_matches, keep_landed_at=True)
    return rows.groupBy("match_id", F.xxhash64(*MATCH_COLUMNS).alias("row_hash")).agg(
        F.min("landed_at").alias("landed_at"))


def with_landing_time(matches: DataFrame, landings: DataFrame) -> DataFrame:
    """Conformed match rows with the ``landed_at`` that ``match_landings`` holds for them."""
    return (matches.withColumn("row_hash", F.xxhash64(*MATCH_COLUMNS))
            .join(landings, ["match_id", "row_hash"], "left").drop("row_hash"))


def first_landed(matches: DataFrame) -> DataFrame:
    """One conformed match row per id: the earliest landed, then lowest scores.

    Expects the ``landed_at`` column of ``with_landing_time``, or as kept by
    ``conform_event_matches``.
    """
    return keep_first(
        matches, ["match_id"],
        [*asc("landed_at"), *asc("home_goals"), *asc("away_goals")])


def distinct_events(match_events: DataFrame, columns: list[Column | str] | None = None,
                    condition: Column | None = None) -> DataFrame:
    """Events with repeated ids removed (a file landed twice repeats them all).

    Rows with equal ids are whole copies, so any one is kept.  The key is
    (match_id, id): copies collapse inside each map task before the shuffle,
    and hashing on the event id spreads even a match whose file landed many
    times evenly over the tasks.  ``condition`` and ``columns`` are applied
    first, so they reach the Parquet scan as pushed filters and a pruned
    read schema.
    """
    ev = match_events if condition is None else match_events.filter(condition)
    if columns is not None:
        ev = ev.select(*columns)
    return ev.dropDuplicates(["match_id", "id"])


#: Event columns that a shot row is built from.
SHOT_EVENT_COLUMNS = ["match_id", "id", "team", "player", "minute", "period", "location",
                      "under_pressure", "shot"]


def is_shot() -> Column:
    return F.col("type.name") == "Shot"


def shot_match_context(feed_matches: DataFrame) -> DataFrame:
    """Per known match id (as bigint): edition year, stage and the two teams."""
    return conform_event_matches(first_match_records(feed_matches)).select(
        F.col("match_id").cast("bigint").alias("match_id"), "year", "stage",
        "home_team", "away_team")


def shots_with_context(shots: DataFrame, context: DataFrame) -> DataFrame:
    """Shot events (SHOT_EVENT_COLUMNS) of known matches, flattened, with geometry.

    A narrow select after an inner join on the match id, so it serves a batch
    of events and a stream of them alike.
    """
    x = zero_as_null(F.get(F.col("location"), 0))
    y = zero_as_null(F.get(F.col("location"), 1))
    located = shots.join(context, "match_id", "inner").select(
        "*", x.alias("x"), y.alias("y"))
    return located.select(
        F.col("id").alias("event_id"),
        F.col("match_id").cast("string").alias("match_id"),
        F.lit(EVENT_FEED).alias("source"),
        "year", "stage", "home_team", "away_team",
        F.col("team.name").alias("team"),
        F.col("team.id").alias("team_id"),
        F.col("player.name").alias("player"),
        F.coalesce(F.col("minute").cast("bigint"), F.lit(0).cast("bigint")).alias("minute"),
        F.coalesce(F.col("period").cast("bigint"), F.lit(1).cast("bigint")).alias("period"),
        "x", "y",
        shot_distance("x", "y").alias("distance"),
        shot_angle("x", "y").alias("angle"),
        F.coalesce(F.col("under_pressure"), F.lit(False)).alias("under_pressure"),
        F.col("shot.xg").alias("provider_xg"),
        F.col("shot.body_part.name").alias("body_part"),
        F.col("shot.type.name").alias("play_type"),
        F.col("shot.technique.name").alias("technique"),
        F.col("shot.outcome.name").alias("outcome"),
        F.when(F.col("shot.outcome.name") == "Goal", 1).otherwise(0).cast("bigint").alias("is_goal"),
    )


def event_shots(match_events: DataFrame, feed_matches: DataFrame) -> DataFrame:
    """Every distinct shot of a known tournament match, flattened, with geometry."""
    shots = distinct_events(match_events, SHOT_EVENT_COLUMNS, is_shot())
    return shots_with_context(shots, shot_match_context(feed_matches))


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def team_entry(teams: str, team_id: str) -> Column:
    """The entry of one team in a match's array of per-team structs, or null."""
    return F.get(F.filter(teams, lambda t: t["team_id"] == F.col(team_id)), F.lit(0))


def event_team_stats(match_events: DataFrame, feed_matches: DataFrame) -> DataFrame:
    """Per tournament match and side: passes, shots, pressures and duels.

    Only matches whose event file landed (at least one event) get rows; a
    side with no events of its own gets zeros.  The events are read once, and a
    match's counts (one entry per team) are joined to it together.

    Hardly any event is repeated, so a task that reads events would only fill
    its memory by looking for repeats.  Events are dealt out by id first, each
    as a few numbers: a hash of its id, its team and one bit per statistic.
    The number of parts is given, as small shuffled rows would be joined into
    parts of many million, and it grows with the events, so that no task needs
    more memory for a longer table.
    """
    kind = F.col("type.name")
    happened = {
        "passes": kind == "Pass",
        "passes_completed": (kind == "Pass") & F.col("pass.outcome").isNull(),
        "shots": kind == "Shot",
        "shots_on_target": (kind == "Shot") & F.col("shot.outcome.name").isin("Goal", "Saved"),
        "pressures": kind == "Pressure",
        "duels": kind == "Duel",
        "duels_won": (kind == "Duel") & F.col("duel.outcome.name").isin("Won", "Success"),
    }
    bits = {stat: 1 << place for place, stat in enumerate(happened)}
    parts = max(int(match_events.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")),
                -(-match_events.count() // EVENTS_PER_PART))
    marks = sum((F.when(condition, bits[stat]).otherwise(0) for stat, condition in happened.items()), F.lit(0))
    ev = (match_events.select("match_id", F.xxhash64("id").alias("event"), F.col("team.id").alias("team_id"),
                              marks.alias("marks"))
          .repartition(parts, "match_id", "event").groupBy("match_id", "event")
          .agg(F.max("team_id").alias("team_id"), F.max("marks").alias("marks")))
    counts = ev.groupBy("match_id", "team_id").agg(
        *[_count_if(F.col("marks").bitwiseAND(bit) > 0).alias(stat) for stat, bit in bits.items()])
    per_match = counts.groupBy(F.col("match_id").alias("match_key")).agg(
        F.collect_list(F.struct("team_id", *happened)).alias("teams"))
    matches = conform_event_matches(first_match_records(feed_matches)).withColumn(
        "match_key", F.col("match_id").cast("bigint")).join(per_match, "match_key", "inner")
    sides = two_sides(
        matches,
        ["match_id", "source", "competition", "year", "stage", "teams"],
        home={
            "team_id": F.col("home_team_id"), "team": F.col("home_team"),
            "opponent": F.col("away_team"), "is_home": F.lit(True),
            "goals_for": F.col("home_goals"), "goals_against": F.col("away_goals"),
            "result": F.col("home_result"),
        },
        away={
            "team_id": F.col("away_team_id"), "team": F.col("away_team"),
            "opponent": F.col("home_team"), "is_home": F.lit(False),
            "goals_for": F.col("away_goals"), "goals_against": F.col("home_goals"),
            "result": invert_result("home_result"),
        })
    joined = sides.withColumn("own", team_entry("teams", "team_id"))
    zero = F.lit(0).cast("bigint")
    filled = {stat: F.coalesce(F.col(f"own.{stat}"), zero) for stat in happened}
    accuracy = F.when(
        filled["passes"] > 0,
        round_half_even(filled["passes_completed"] / filled["passes"] * F.lit(100.0)),
    ).otherwise(F.lit(0.0))
    return joined.select(
        "match_id", "team_id", "source", "competition", "year", "stage", "team",
        "opponent", "is_home", "goals_for", "goals_against", "result",
        filled["passes"].alias("passes"),
        filled["passes_completed"].alias("passes_completed"),
        accuracy.alias("pass_accuracy"),
        filled["shots"].alias("shots"),
        filled["shots_on_target"].alias("shots_on_target"),
        filled["pressures"].alias("pressures"),
        filled["duels"].alias("duels"),
        filled["duels_won"].alias("duels_won"),
    )


# --- results CSV ----------------------------------------------------------------

def qualifier_csv_lines(csv_results: DataFrame) -> DataFrame:
    """Lines of the current qualifying campaign (league and season match)."""
    league = F.lower(F.col("league_division")).contains(QUALIFIER_LEAGUE)
    return csv_results.filter(league & (F.col("season") == QUALIFIER_SEASON))


def _csv_match_lines(csv_results: DataFrame) -> DataFrame:
    return qualifier_csv_lines(csv_results).filter(F.col("result").isin("H", "D", "A"))


def conform_csv_matches(csv_results: DataFrame) -> DataFrame:
    """Qualifier lines of the results CSV as typed match rows.

    The result letter is trusted over the score; unreadable goals count 0.
    """
    lines = _csv_match_lines(csv_results)
    return lines.select(
        F.concat(F.lit("csv_"), F.col("match_id")).alias("match_id"),
        F.lit(RESULTS_CSV).alias("source"),
        F.lit(QUALIFIERS).alias("competition"),
        F.lit(QUALIFIER_YEAR).cast("bigint").alias("year"),
        parse_timestamp_any("date", CSV_DATE_FORMATS).alias("match_date"),
        "home_team", "away_team",
        null_of("bigint").alias("home_team_id"),
        null_of("bigint").alias("away_team_id"),
        safe_long("home_goals").alias("home_goals"),
        safe_long("away_goals").alias("away_goals"),
        result_from_letter("result").alias("home_result"),
        F.col("round").alias("stage"),
        "stadium",
    )


#: Column with the names of the statistics that a team row's source reported.
REPORTED = "reported"


def _csv_side_stats(prefix: str) -> dict:
    out, reported = {}, []
    for stat in TEAM_STAT_COLUMNS[12:]:
        if stat == "pressures":
            out[stat] = null_of("bigint")
            continue
        source, is_count = CSV_STAT_SOURCES[stat]
        column = F.col(f"{prefix}_{source}")
        out[stat] = safe_long(column) if is_count else safe_double(column)
        readable = (safe_long(column, None) if is_count else safe_double(column, None)).isNotNull()
        reported.append(F.when(readable, F.lit(stat)))
    return out | {REPORTED: F.array_compact(F.array(*reported))}


def csv_team_stats(csv_results: DataFrame, keep_reported: bool = False) -> DataFrame:
    """Each qualifier CSV line as a home row and an away row of team statistics.

    Cells that hold no readable number count 0.  With ``keep_reported`` the
    column ``reported`` names the others, so that a reported 0 stays apart.
    """
    base = _csv_match_lines(csv_results)
    typed = base.select(
        "*",
        F.concat(F.lit("csv_"), F.col("match_id")).alias("m_id"),
        safe_long("home_goals").alias("h_goals"),
        safe_long("away_goals").alias("a_goals"),
        result_from_letter("result").alias("h_result"),
    )
    home = {"is_home": F.lit(True), "team_id": null_of("bigint"),
            "team": F.col("home_team"), "opponent": F.col("away_team"),
            "goals_for": F.col("h_goals"), "goals_against": F.col("a_goals"),
            "result": F.col("h_result"), **_csv_side_stats("home")}
    away = {"is_home": F.lit(False), "team_id": null_of("bigint"),
            "team": F.col("away_team"), "opponent": F.col("home_team"),
            "goals_for": F.col("a_goals"), "goals_against": F.col("h_goals"),
            "result": invert_result("h_result"), **_csv_side_stats("away")}
    shared = typed.select(
        "*",
        F.lit(RESULTS_CSV).alias("source"),
        F.lit(QUALIFIERS).alias("competition"),
        F.lit(QUALIFIER_YEAR).cast("bigint").alias("year"),
        F.col("round").alias("stage"),
    ).withColumnRenamed("match_id", "raw_match_id").withColumnRenamed("m_id", "match_id")
    sides = two_sides(shared, ["match_id", "source", "competition", "year", "stage"], home, away)
    return sides.select(*TEAM_STAT_COLUMNS, *([REPORTED] if keep_reported else []))


# --- fixture feed ----------------------------------------------------------------

def finished_fixtures(api_fixtures: DataFrame) -> DataFrame:
    """Fixture records whose short status counts as finished."""
    return api_fixtures.filter(F.col("fixture.status.short").isin(*FINISHED_STATUSES))


def struct_field(path: str, type_name: str) -> Column:
    """A nested field of struct columns, by dotted path (already typed)."""
    del type_name
    return F.col(path)


def fixture_match_columns(get: Callable[[str, str], Column] = struct_field) -> list:
    """Typed match columns of fixture items (shared by batch and streaming).

    ``get(path, type)`` reads one field of an item by dotted path: struct
    access for the typed fixture table, a VARIANT lookup for raw API bodies.
    """
    home_goals = F.coalesce(get("goals.home", "bigint").cast("bigint"), F.lit(0).cast("bigint"))
    away_goals = F.coalesce(get("goals.away", "bigint").cast("bigint"), F.lit(0).cast("bigint"))
    return [
        F.concat(F.lit("fixture_"), get("fixture.id", "bigint").cast("string")).alias("match_id"),
        F.lit(FIXTURE_FEED).alias("source"),
        F.lit(QUALIFIERS).alias("competition"),
        F.lit(QUALIFIER_YEAR).cast("bigint").alias("year"),
        parse_iso_instant(get("fixture.date", "string")).alias("match_date"),
        get("teams.home.name", "string").alias("home_team"),
        get("teams.away.name", "string").alias("away_team"),
        get("teams.home.id", "bigint").cast("bigint").alias("home_team_id"),
        get("teams.away.id", "bigint").cast("bigint").alias("away_team_id"),
        home_goals.alias("home_goals"),
        away_goals.alias("away_goals"),
        score_result(home_goals, away_goals).alias("home_result"),
        F.coalesce(get("league.round", "string"), F.lit("qualification")).alias("stage"),
        get("fixture.venue.name", "string").alias("stadium"),
    ]


def conform_fixture_matches(api_fixtures: DataFrame, feed_manifest: DataFrame) -> DataFrame:
    """Finished fixture-feed records as typed qualifier matches with confederation."""
    manifest = checked_broadcast(
        feed_manifest.select("file_name", "confederation").dropDuplicates(["file_name"]))
    done = finished_fixtures(api_fixtures).join(manifest, "file_name", "left")
    return done.select(*fixture_match_columns(), "confederation")


def fixture_team_stats(api_fixtures: DataFrame) -> DataFrame:
    """Two team rows per finished fixture: goals and result, statistics null."""
    done = finished_fixtures(api_fixtures)
    matches = done.select(*fixture_match_columns())
    nulls = {s: null_of("double" if s in _DOUBLE_STATS else "bigint")
             for s in TEAM_STAT_COLUMNS[12:]}
    home = {"is_home": F.lit(True), "team_id": F.col("home_team_id"),
            "team": F.col("home_team"), "opponent": F.col("away_team"),
            "goals_for": F.col("home_goals"), "goals_against": F.col("away_goals"),
            "result": F.col("home_result"), **nulls}
    away = {"is_home": F.lit(False), "team_id": F.col("away_team_id"),
            "team": F.col("away_team"), "opponent": F.col("home_team"),
            "goals_for": F.col("away_goals"), "goals_against": F.col("home_goals"),
            "result": invert_result("home_result"), **nulls}
    sides = two_sides(matches, ["match_id", "source", "competition", "year", "stage"], home, away)
    return sides.select(*TEAM_STAT_COLUMNS)


# --- bronze tables ----------------------------------------------------------------

def bronze_qualifiers(csv_results: DataFrame, api_fixtures: DataFrame,
                      feed_manifest: DataFrame) -> DataFrame:
    """Qualifier matches: CSV rows followed by fixture-feed rows."""
    return conform_csv_matches(csv_results).unionByName(
        conform_fixture_matches(api_fixtures, feed_manifest).drop("confederation"))


def bronze_team_stats(match_events: DataFrame, feed_matches: DataFrame,
                      csv_results: DataFrame, api_fixtures: DataFrame) -> DataFrame:
    """Team statistics of all three sources in one table (missing columns null)."""
    events = event_team_stats(match_events, feed_matches)
    for stat in ("possession",):
        events = events.withColumn(stat, null_of("double"))
    for stat in ("corners", "yellow_cards", "red_cards", "fouls"):
        events = events.withColumn(stat, null_of("bigint"))
    return (events.select(*TEAM_STAT_COLUMNS)
            .unionByName(csv_team_stats(csv_results))
            .unionByName(fixture_team_stats(api_fixtures)))
