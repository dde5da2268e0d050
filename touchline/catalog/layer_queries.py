"""Queries over the bronze, silver and gold tables of a raw data set.

Each function takes a session and the folder holding the raw Parquet tables
and returns a lazy DataFrame.  The ``*_SQL`` constants state the same result
in DuckDB SQL over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.catalog.base_sql import BRONZE_CTES, GOLD_CTES, SILVER_CTES, mean1_sql, number_sql, with_ctes
from touchline.catalog.tables import FootballTables, dataset_workspace
from touchline.operators import bronze as bronze_ops
from touchline.operators import gold as gold_ops
from touchline.operators import names
from touchline.operators import silver as silver_ops
from touchline.operators.common import checked_broadcast
from touchline.plans import silver_checks


def _tables(spark: SparkSession, root: str) -> FootballTables:
    return FootballTables.from_parquet(spark, root)


# --- bronze --------------------------------------------------------------------

def conform_event_matches(spark: SparkSession, root: str) -> DataFrame:
    """Event-feed match records flattened to the fourteen typed match columns."""
    return _tables(spark, root).event_matches


CONFORM_EVENT_MATCHES_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM event_matches")


def event_shots(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct shot of a known tournament match, with context and geometry."""
    return _tables(spark, root).event_shots


EVENT_SHOTS_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM event_shots")


def event_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per tournament match and side: event counts and pass accuracy."""
    return _tables(spark, root).event_team_stats


EVENT_TEAM_STATS_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM event_team_stats")


def conform_csv_matches(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier lines of the results CSV as typed match rows."""
    return _tables(spark, root).csv_matches


CONFORM_CSV_MATCHES_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM csv_matches")


def csv_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each qualifier CSV line as home and away team-statistics rows."""
    return _tables(spark, root).csv_team_stats


CSV_TEAM_STATS_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM csv_team_stats")


def conform_fixture_matches(spark: SparkSession, root: str) -> DataFrame:
    """Finished fixture-feed records as typed qualifier matches with confederation."""
    return _tables(spark, root).fixture_matches


CONFORM_FIXTURE_MATCHES_SQL = with_ctes(BRONZE_CTES, "SELECT * FROM fixture_matches")


def fixture_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Two team rows per finished fixture, detailed statistics null."""
    return _tables(spark, root).fixture_team_stats


FIXTURE_TEAM_STATS_SQL = with_ctes(BRONZE_CTES, """
SELECT *, CAST(NULL AS BIGINT) AS passes, CAST(NULL AS BIGINT) AS passes_completed,
       CAST(NULL AS DOUBLE) AS pass_accuracy, CAST(NULL AS BIGINT) AS shots,
       CAST(NULL AS BIGINT) AS shots_on_target, CAST(NULL AS BIGINT) AS pressures,
       CAST(NULL AS BIGINT) AS duels, CAST(NULL AS BIGINT) AS duels_won,
       CAST(NULL AS DOUBLE) AS possession, CAST(NULL AS BIGINT) AS corners,
       CAST(NULL AS BIGINT) AS yellow_cards, CAST(NULL AS BIGINT) AS red_cards,
       CAST(NULL AS BIGINT) AS fouls
FROM fixture_team_stats
""")


def qualifier_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current qualifying-campaign lines of the results CSV, unchanged."""
    return bronze_ops.qualifier_csv_lines(_tables(spark, root).raw.csv_results)


QUALIFIER_CSV_LINES_SQL = """
SELECT * FROM csv_results
WHERE lower(league_division) LIKE '%world cup - qualification%' AND season = '2026'
"""


# --- silver --------------------------------------------------------------------

def silver_matches(spark: SparkSession, root: str) -> DataFrame:
    """Clean tournament matches, one row per match id."""
    return _tables(spark, root).silver_matches


SILVER_MATCHES_SQL = with_ctes(SILVER_CTES, "SELECT * FROM silver_matches")


def silver_shots(spark: SparkSession, root: str) -> DataFrame:
    """Clean tournament shots with canonical names, band and on-target flag."""
    return _tables(spark, root).silver_shots


SILVER_SHOTS_SQL = with_ctes(SILVER_CTES, "SELECT * FROM silver_shots")


def silver_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Clean team-match statistics of all sources, one row per match and team."""
    return _tables(spark, root).silver_team_stats


SILVER_TEAM_STATS_SQL = with_ctes(SILVER_CTES, """
SELECT match_id, team, source, competition, year, stage, team_id, opponent, is_home,
       goals_for, goals_against, result, passes, passes_completed, pass_accuracy, shots,
       shots_on_target, pressures, duels, duels_won, possession, corners, yellow_cards,
       red_cards, fouls, shots_off_target, duels_lost, duel_win_pct, source_weight
FROM silver_team_stats
""")


def silver_qualifiers(spark: SparkSession, root: str) -> DataFrame:
    """Clean qualifier matches of both qualifier sources (not deduplicated)."""
    return _tables(spark, root).silver_qualifiers


SILVER_QUALIFIERS_SQL = with_ctes(SILVER_CTES, "SELECT * FROM silver_qualifiers")


def team_perspective(spark: SparkSession, root: str) -> DataFrame:
    """Two team-centred rows per clean tournament or qualifier match."""
    t = _tables(spark, root)
    return silver_ops.team_perspective(t.silver_matches.unionByName(t.silver_qualifiers))


TEAM_PERSPECTIVE_SQL = with_ctes(SILVER_CTES, """
, both_tables AS (SELECT * FROM silver_matches UNION ALL SELECT * FROM silver_qualifiers)
SELECT match_id, source, year, true AS is_home, home_team AS team, away_team AS opponent,
       home_goals AS goals_for, away_goals AS goals_against, home_result AS result
FROM both_tables
UNION ALL
SELECT match_id, source, year, false, away_team, home_team, away_goals, home_goals,
       CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END
FROM both_tables
""").replace("\n, both_tables", ",\nboth_tables")


def distinct_teams(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct canonical team of a clean tournament or qualifier match."""
    return _tables(spark, root).teams


DISTINCT_TEAMS_SQL = with_ctes(GOLD_CTES, "SELECT team FROM teams")


def team_name_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every raw team spelling across the feeds, its canonical name and frequency."""
    t = _tables(spark, root)
    raw = t.raw
    spellings = (
        raw.feed_matches.select(F.col("home_team.home_team_name").alias("raw_name"))
        .unionByName(raw.feed_matches.select(F.col("away_team.away_team_name").alias("raw_name")))
        .unionByName(raw.match_events.select(F.col("team.name").alias("raw_name")))
        .unionByName(raw.csv_results.select(F.col("home_team").alias("raw_name")))
        .unionByName(raw.csv_results.select(F.col("away_team").alias("raw_name")))
        .unionByName(raw.api_fixtures.select(F.col("teams.home.name").alias("raw_name")))
        .unionByName(raw.api_fixtures.select(F.col("teams.away.name").alias("raw_name"))))
    counts = (spellings.filter(F.col("raw_name").isNotNull())
              .groupBy("raw_name").agg(F.count(F.lit(1)).alias("occurrences")))
    lookup = t.team_names.select(F.col("alias").alias("raw_name"), "canonical",
                                 F.lit(True).alias("listed"))
    return (counts.join(lookup, "raw_name", "left")
            .select("raw_name", F.coalesce("canonical", "raw_name").alias("canonical"),
                    F.coalesce("listed", F.lit(False)).alias("listed"), "occurrences"))


TEAM_NAME_RESOLUTION_SQL = with_ctes(BRONZE_CTES, """
, spellings AS (
  SELECT home_team.home_team_name AS raw_name FROM feed_matches
  UNION ALL SELECT away_team.away_team_name FROM feed_matches
  UNION ALL SELECT team.name FROM match_events
  UNION ALL SELECT home_team FROM csv_results
  UNION ALL SELECT away_team FROM csv_results
  UNION ALL SELECT teams.home.name FROM api_fixtures
  UNION ALL SELECT teams.away.name FROM api_fixtures)
SELECT s.raw_name, COALESCE(a.canonical, s.raw_name) AS canonical,
       a.alias IS NOT NULL AS listed, count(*) AS occurrences
FROM spellings s LEFT JOIN team_alias a ON a.alias = s.raw_name
WHERE s.raw_name IS NOT NULL
GROUP BY s.raw_name, a.canonical, a.alias
""").replace("\n, spellings", ",\nspellings")


def suggest_team_aliases(spark: SparkSession, root: str) -> DataFrame:
    """The nearest known name of every team spelling that the alias list doesn't know."""
    raw = _tables(spark, root).raw
    known = (raw.name_aliases.filter(F.col("domain") == "team").select(F.col("canonical").alias("name"))
             .union(raw.team_regions.select("team")).distinct())
    unknown = team_name_resolution(spark, root).join(
        checked_broadcast(known), F.col("canonical") == F.col("name"), "left_anti")
    return names.suggest_names(unknown, known)


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by each silver cleaning rule, applied in order."""
    t = _tables(spark, root)
    duplicates = t.bronze_matches.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_distinct("match_id").alias("distinct_ids"),
    ).select(F.lit("duplicate_match").alias("rule"), "before",
             (F.col("before") - F.col("distinct_ids")).alias("removed"))
    located = F.col("x").isNotNull() & F.col("y").isNotNull()
    penalty = F.col("play_type").eqNullSafe("Penalty")
    too_far = F.col("distance") > silver_ops.MAX_SHOT_DISTANCE
    s = t.event_shots.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~located).alias("no_location"),
        F.count_if(located & penalty).alias("penalties"),
        F.count_if(located & ~penalty & too_far).alias("too_far"))
    n, no_loc, pen = F.col("n"), F.col("no_location"), F.col("penalties")
    shot_rules = s.select(F.inline(F.array(
        F.struct(F.lit("shot_no_location").alias("rule"), n.alias("before"),
                 no_loc.alias("removed")),
        F.struct(F.lit("shot_penalty").alias("rule"), (n - no_loc).alias("before"),
                 pen.alias("removed")),
        F.struct(F.lit("shot_too_far").alias("rule"), (n - no_loc - pen).alias("before"),
                 F.col("too_far").alias("removed")))))
    return duplicates.unionByName(shot_rules).select(
        "rule", F.col("before").cast("bigint").alias("before"),
        F.col("removed").cast("bigint").alias("removed"))


CLEANING_AUDIT_SQL = with_ctes(BRONZE_CTES, """
, s AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE x IS NULL OR y IS NULL) AS no_loc,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND play_type IS NOT DISTINCT FROM 'Penalty') AS pen,
         count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL AND play_type IS DISTINCT FROM 'Penalty'
                  AND distance > 130) AS far
  FROM event_shots),
m AS (SELECT count(*) AS n, count(DISTINCT match_id) AS d FROM event_matches)
SELECT 'duplicate_match' AS rule, CAST(n AS BIGINT) AS before, CAST(n - d AS BIGINT) AS removed FROM m
UNION ALL SELECT 'shot_no_location', n, no_loc FROM s
UNION ALL SELECT 'shot_penalty', n - no_loc, pen FROM s
UNION ALL SELECT 'shot_too_far', n - no_loc - pen, far FROM s
""").replace("\n, s AS", ",\ns AS")


def ordered_match_listing(spark: SparkSession, root: str) -> DataFrame:
    """Clean tournament matches in (edition, date, id) order, numbered from one."""
    from touchline.operators.scan import global_positions
    matches = _tables(spark, root).silver_matches
    return global_positions(
        matches, ["year", "match_date", "match_id"], "position"
    ).select("position", *silver_ops.SILVER_MATCH_COLUMNS)


ORDERED_MATCH_LISTING_SQL = with_ctes(SILVER_CTES, """
SELECT row_number() OVER (ORDER BY year NULLS LAST, match_date NULLS LAST, match_id) AS position, *
FROM silver_matches
""")


# --- gold ----------------------------------------------------------------------

def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each canonical team with its region ('other' when not listed)."""
    return _tables(spark, root).team_dimension


TEAM_DIMENSION_SQL = with_ctes(GOLD_CTES, """
SELECT t.team, COALESCE((SELECT any_value(r.region) FROM team_regions r WHERE r.team = t.team),
                        'other') AS region
FROM teams t
""")


def match_facts(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches with eight statistics per side, missing values zero."""
    return _tables(spark, root).match_facts


MATCH_FACTS_SQL = with_ctes(GOLD_CTES, """
, joined AS (
  SELECT m.*, h.passes AS hp, h.passes_completed AS hpc, h.pass_accuracy AS hpa, h.shots AS hs,
         h.shots_on_target AS hso, h.pressures AS hpr, h.duels_won AS hdw, h.possession AS hpos,
         a.passes AS ap, a.passes_completed AS apc, a.pass_accuracy AS apa, a.shots AS as_,
         a.shots_on_target AS aso, a.pressures AS apr, a.duels_won AS adw, a.possession AS apos
  FROM silver_matches m
  LEFT JOIN silver_team_stats h ON h.match_id = m.match_id AND h.is_home
  LEFT JOIN silver_team_stats a ON a.match_id = m.match_id AND NOT a.is_home)
SELECT match_id, source, competition, year, match_date, home_team, away_team, home_team_id,
       away_team_id, home_goals, away_goals, home_result, stage, stadium, goal_diff,
       source_weight,
       COALESCE(hp, 0) AS home_passes, COALESCE(hpc, 0) AS home_passes_completed,
       COALESCE(hpa, 0.0) AS home_pass_accuracy, COALESCE(hs, 0) AS home_shots,
       COALESCE(hso, 0) AS home_shots_on_target, COALESCE(hpr, 0) AS home_pressures,
       COALESCE(hdw, 0) AS home_duels_won,
       COALESCE(CASE WHEN hpos IS NULL THEN
                  CASE WHEN hp IS NOT NULL AND ap IS NOT NULL AND hp + ap <> 0
                       THEN round_even(hp / (hp + ap) * 100.0 * 10, 0) / 10 END
                ELSE hpos END, 0.0) AS home_possession,
       COALESCE(ap, 0) AS away_passes, COALESCE(apc, 0) AS away_passes_completed,
       COALESCE(apa, 0.0) AS away_pass_accuracy, COALESCE(as_, 0) AS away_shots,
       COALESCE(aso, 0) AS away_shots_on_target, COALESCE(apr, 0) AS away_pressures,
       COALESCE(adw, 0) AS away_duels_won,
       COALESCE(CASE WHEN hpos IS NULL THEN
                  CASE WHEN hp IS NOT NULL AND ap IS NOT NULL AND hp + ap <> 0
                       THEN round_even(ap / (hp + ap) * 100.0 * 10, 0) / 10 END
                ELSE apos END, 0.0) AS away_possession
FROM joined
""").replace("\n, joined AS", ",\njoined AS")


def tournament_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per edition and team: record, points, goals, points % and mean statistics."""
    return _tables(spark, root).tournament_standings


TOURNAMENT_STANDINGS_SQL = with_ctes(GOLD_CTES, "SELECT * FROM tournament_standings")


def qualifier_standings(spark: SparkSession, root: str) -> DataFrame:
    """Per qualifier team: record, goals and means (results fallback without stats)."""
    return _tables(spark, root).qualifier_standings


QUALIFIER_STANDINGS_SQL = with_ctes(GOLD_CTES, "SELECT * FROM qualifier_standings")


def furthest_stage(spark: SparkSession, root: str) -> DataFrame:
    """The furthest tournament stage each canonical team reached."""
    return _tables(spark, root).furthest_stage


FURTHEST_STAGE_SQL = with_ctes(GOLD_CTES, """
, played AS (
  SELECT team, stage,
         CASE stage WHEN 'group' THEN 1 WHEN 'round_of_16' THEN 2 WHEN 'quarter_final' THEN 3
              WHEN 'semi_final' THEN 4 WHEN 'third_place' THEN 5 WHEN 'final' THEN 6
              ELSE 0 END AS r
  FROM (SELECT home_team AS team, stage FROM silver_matches
        UNION ALL SELECT away_team, stage FROM silver_matches)),
best AS (
  SELECT team, stage, r FROM played
  QUALIFY row_number() OVER (PARTITION BY team ORDER BY r DESC, stage NULLS LAST) = 1)
SELECT t.team, CASE WHEN b.team IS NULL THEN 'group' ELSE b.stage END AS furthest_stage,
       CAST(CASE WHEN b.team IS NULL THEN 1 ELSE b.r END AS BIGINT) AS stage_rank
FROM teams t LEFT JOIN best b ON b.team = t.team
""").replace("\n, played AS", ",\nplayed AS")


def shot_features(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready shot rows: geometry, timing, pressure, one-hot categories."""
    return _tables(spark, root).shot_features


SHOT_FEATURES_SQL = with_ctes(GOLD_CTES, "SELECT * FROM shot_features")


def tournament_match_features(spark: SparkSession, root: str) -> DataFrame:
    """The nineteen outcome features and the label of each tournament match."""
    return _tables(spark, root).tournament_match_features


TOURNAMENT_MATCH_FEATURES_SQL = with_ctes(GOLD_CTES, "SELECT * FROM tournament_match_features")


def qualifier_match_features(spark: SparkSession, root: str) -> DataFrame:
    """Outcome features of qualifier matches from qualifier standings."""
    return _tables(spark, root).qualifier_match_features


QUALIFIER_MATCH_FEATURES_SQL = with_ctes(GOLD_CTES, "SELECT * FROM qualifier_match_features")


def outcome_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Weighted outcome-model training rows, tagged by origin, nulls zeroed."""
    return _tables(spark, root).outcome_training_set


OUTCOME_TRAINING_SET_SQL = with_ctes(GOLD_CTES, "SELECT * FROM outcome_training_set")


def merge_qualifier_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per real qualifier match, merged over repeated lines and both sources."""
    return silver_ops.merge_qualifier_matches(_tables(spark, root).silver_qualifiers)


_MERGED_CTES = SILVER_CTES + """,
q AS (SELECT *, CAST(match_date AS DATE) AS day,
               CASE WHEN match_date IS NULL THEN match_id END AS undated FROM silver_qualifiers),
seen AS (SELECT day, home_team, away_team, undated, count(*) AS reports, count(DISTINCT source) AS sources,
                count(DISTINCT home_goals) > 1 OR count(DISTINCT away_goals) > 1 AS score_conflict
         FROM q GROUP BY ALL),
first AS (SELECT * FROM q QUALIFY row_number() OVER (
            PARTITION BY day, home_team, away_team, undated
            ORDER BY source = 'results_csv' DESC, match_id, home_goals NULLS LAST,
                     away_goals NULLS LAST, home_result NULLS LAST) = 1),
merged AS (
SELECT f.match_id, f.day AS match_date, f.home_team, f.away_team, f.source, f.home_goals, f.away_goals,
       f.home_result, s.reports, s.sources, s.score_conflict
FROM first f JOIN seen s
  ON s.day IS NOT DISTINCT FROM f.day AND s.home_team IS NOT DISTINCT FROM f.home_team
 AND s.away_team IS NOT DISTINCT FROM f.away_team AND s.undated IS NOT DISTINCT FROM f.undated)
"""

MERGE_QUALIFIER_MATCHES_SQL = with_ctes(_MERGED_CTES, "SELECT * FROM merged")


def merged_qualifier_standings(spark: SparkSession, root: str) -> DataFrame:
    """Qualifier standings over real matches, with means of reported statistics only."""
    t = _tables(spark, root)
    stats = silver_ops.silver_team_stats(
        bronze_ops.csv_team_stats(t.raw.csv_results, keep_reported=True), t.team_names, t.stage_names)
    return gold_ops.merged_qualifier_standings(silver_ops.merge_qualifier_matches(t.silver_qualifiers), stats)


#: Statistic -> its text in the CSV, and whether fractions are cut off.
_CSV_FIGURES = {"passes": ("p_tot", True), "pass_accuracy": ("p_pct", False), "shots": ("s_tot", True),
                "possession": ("poss", False)}
_FIGURES_SQL = ", ".join(f"{f'trunc({number_sql(c)})' if whole else number_sql(c)} AS {name}"
                         for name, (c, whole) in _CSV_FIGURES.items())
MERGED_QUALIFIER_STANDINGS_SQL = with_ctes(_MERGED_CTES + f""",
sides AS (
  SELECT match_id, home_team AS team, home_goals AS gf, away_goals AS ga, home_result AS r FROM merged
  UNION ALL SELECT match_id, away_team, away_goals, home_goals,
    CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END FROM merged),
records AS (
  SELECT team, count(*) AS games, count(*) FILTER (WHERE r = 'win') AS wins,
         count(*) FILTER (WHERE r = 'draw') AS draws, count(*) FILTER (WHERE r = 'loss') AS losses,
         CAST(sum(gf) AS BIGINT) AS gf, CAST(sum(ga) AS BIGINT) AS ga
  FROM sides WHERE team <> 'nan' GROUP BY team),
figures AS (
  SELECT s.match_id, COALESCE(a.canonical, s.team) AS team, s.is_home, s.goals_for, s.goals_against,
         COALESCE(o.canonical, s.opponent) AS opponent, {_FIGURES_SQL}
  FROM csv_side s LEFT JOIN team_alias a ON a.alias = s.team LEFT JOIN team_alias o ON o.alias = s.opponent),
once AS (SELECT * FROM figures QUALIFY row_number() OVER (
           PARTITION BY match_id, team ORDER BY is_home DESC, goals_for, goals_against, opponent,
           {", ".join(f"COALESCE({f}, 0)" for f in _CSV_FIGURES)}) = 1),
means AS (SELECT team, {", ".join(f"{mean1_sql(f)} AS avg_{f}" for f in _CSV_FIGURES)}
          FROM once WHERE (match_id, team) IN (SELECT (match_id, team) FROM sides) GROUP BY team)
""", f"""
SELECT r.team, games, wins, draws, losses, 3 * wins + draws AS points, gf AS goals_for, ga AS goals_against,
       gf - ga AS goal_diff, round_even((3 * wins + draws) / (games * 3) * 100 * 10, 0) / 10 AS points_pct,
       {", ".join(f"avg_{f}" for f in _CSV_FIGURES)}
FROM records r LEFT JOIN means m ON m.team = r.team
""")


def prior_match_features(spark: SparkSession, root: str) -> DataFrame:
    """Outcome features of every tournament match from its teams' earlier matches only."""
    t = _tables(spark, root)
    return gold_ops.prior_match_features(t.silver_matches, t.silver_team_stats, t.silver_qualifiers)


def _prior_sql(side: str) -> str:
    return f"""
{side} AS (
  SELECT m.match_id, count(s.match_id) AS n,
         (3 * count(*) FILTER (WHERE s.result = 'win') + count(*) FILTER (WHERE s.result = 'draw'))
           / NULLIF(3 * count(s.match_id), 0) * 100 AS pct,
         sum(COALESCE(s.goals_for, 0)) FILTER (WHERE s.match_id IS NOT NULL) / NULLIF(count(s.match_id), 0) AS gf,
         sum(COALESCE(s.goals_against, 0)) FILTER (WHERE s.match_id IS NOT NULL) / NULLIF(count(s.match_id), 0) AS ga,
         avg(s.shots) AS shots, avg(s.pass_accuracy) AS acc, avg(s.pressures) AS press
  FROM silver_matches m LEFT JOIN history s ON s.team = m.{side}_team
   AND (s.match_date < m.match_date OR (s.match_date = m.match_date AND s.match_id < m.match_id))
  GROUP BY m.match_id),
{side}_qual AS (
  SELECT m.match_id, CASE WHEN count(q.team) = 0 THEN 50.0 ELSE
         (3 * count(*) FILTER (WHERE q.r = 'win') + count(*) FILTER (WHERE q.r = 'draw'))
           / (3 * count(q.team)) * 100 END AS pct
  FROM silver_matches m LEFT JOIN qual q ON q.team = m.{side}_team AND q.match_date < m.match_date
  GROUP BY m.match_id)"""


PRIOR_MATCH_FEATURES_SQL = with_ctes(SILVER_CTES, """
, history AS (SELECT s.*, m.match_date FROM silver_team_stats s JOIN silver_matches m USING (match_id)
              WHERE s.source = 'event_feed'),
qual AS (SELECT match_date, home_team AS team, home_result AS r FROM silver_qualifiers
         UNION ALL SELECT match_date, away_team,
           CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END
         FROM silver_qualifiers),""" + _prior_sql("home") + "," + _prior_sql("away") + """
SELECT m.match_id, m.year,
       CAST(CASE m.stage WHEN 'group' THEN 1 WHEN 'round_of_16' THEN 2 WHEN 'quarter_final' THEN 3
            WHEN 'semi_final' THEN 4 WHEN 'third_place' THEN 5 WHEN 'final' THEN 6 ELSE 1 END AS DOUBLE) AS stage_code,
       h.pct AS home_points_pct, h.gf AS home_goals_for_pg, h.ga AS home_goals_against_pg,
       h.shots AS home_avg_shots, h.acc AS home_pass_accuracy, h.press AS home_avg_pressures,
       a.pct AS away_points_pct, a.gf AS away_goals_for_pg, a.ga AS away_goals_against_pg,
       a.shots AS away_avg_shots, a.acc AS away_pass_accuracy, a.press AS away_avg_pressures,
       hq.pct AS home_qual_points_pct, aq.pct AS away_qual_points_pct,
       h.pct - a.pct AS diff_points_pct, h.gf - a.gf AS diff_goals_for, h.shots - a.shots AS diff_shots,
       hq.pct - aq.pct AS diff_qual_points_pct,
       CAST(CASE m.home_result WHEN 'win' THEN 1 WHEN 'loss' THEN -1 ELSE 0 END AS BIGINT) AS label
FROM silver_matches m JOIN home h USING (match_id) JOIN away a USING (match_id)
JOIN home_qual hq USING (match_id) JOIN away_qual aq USING (match_id)
""")


def check_silver_quality(spark: SparkSession, root: str) -> DataFrame:
    """Rows checked and failing per quality rule; failing rows go to a quarantine table."""
    t = _tables(spark, root)
    return silver_checks.check_silver_quality(
        {"matches": t.silver_matches, "shots": t.silver_shots, "team_stats": t.silver_team_stats,
         "qualifiers": t.silver_qualifiers}, dataset_workspace(spark, root, "layers"))


def _rule_sql(rule: str, table: str, good: str) -> str:
    return (f"SELECT '{rule}' AS rule, '{table}' AS \"table\", count(*) AS checked, "
            f"count(*) FILTER (WHERE NOT ({good})) AS failed FROM silver_{table}")


CHECK_SILVER_QUALITY_SQL = with_ctes(SILVER_CTES, "\nUNION ALL ".join([
    _rule_sql("different_teams", "matches", "home_team <> away_team"),
    _rule_sql("has_score", "matches", "home_goals IS NOT NULL AND away_goals IS NOT NULL"),
    _rule_sql("on_pitch", "shots", "x BETWEEN 0 AND 120 AND y BETWEEN 0 AND 80"),
    _rule_sql("xg_range", "shots", "provider_xg BETWEEN 0 AND 1"),
    _rule_sql("passes_fit", "team_stats", "passes_completed <= passes"),
    _rule_sql("shots_fit", "team_stats", "shots_on_target <= shots"),
    _rule_sql("percent_range", "team_stats",
              "pass_accuracy BETWEEN 0 AND 100 AND possession BETWEEN 0 AND 100"),
    _rule_sql("has_date", "qualifiers", "match_date IS NOT NULL"),
    _rule_sql("result_fits_score", "qualifiers",
              "home_result = CASE WHEN home_goals > away_goals THEN 'win' WHEN home_goals = away_goals "
              "THEN 'draw' WHEN home_goals < away_goals THEN 'loss' END"),
]))
