"""Reports and model-evaluation queries over a raw data set.

Each function takes (spark, root) and returns a lazy DataFrame; ``*_SQL``
constants give the same result in DuckDB SQL over the raw tables where SQL
can state it exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.catalog.base_sql import GOLD_CTES, SILVER_CTES, with_ctes
from touchline.catalog.tables import FootballTables
from touchline.operators import evaluation, ratings, reports, sampling, silver


def _tables(spark: SparkSession, root: str) -> FootballTables:
    return FootballTables.from_parquet(spark, root)


def _more(ctes: str, sql: str) -> str:
    """Reference SQL whose final part starts with further CTEs (", name AS (...)")."""
    return "WITH " + ctes.strip() + sql.rstrip()


def shot_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shots, goals, conversion % and mean distance per edition and overall."""
    return reports.shot_summary(_tables(spark, root).silver_shots)


SHOT_SUMMARY_SQL = _more(SILVER_CTES, """
SELECT year, count(*) AS shots, CAST(sum(is_goal) AS BIGINT) AS goals,
       round_even(sum(is_goal) / count(*) * 100.0 * 10, 0) / 10 AS conversion_pct,
       avg(distance) AS avg_distance
FROM silver_shots GROUP BY GROUPING SETS ((year), ())
""")


def xg_band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shots, goals, goal rate and mean provider xG per xG band."""
    return reports.xg_band_summary(_tables(spark, root).silver_shots)


XG_BAND_SUMMARY_SQL = _more(SILVER_CTES, """
SELECT band, count(*) AS shots, CAST(sum(is_goal) AS BIGINT) AS goals,
       sum(is_goal) / count(*) AS goal_rate, avg(provider_xg) AS avg_xg
FROM (SELECT *, CASE WHEN provider_xg > 0.3 THEN 'high' WHEN provider_xg >= 0.1 THEN 'medium'
                     ELSE 'low' END AS band
      FROM silver_shots WHERE provider_xg IS NOT NULL)
GROUP BY band
""")


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Clean matches, stat rows, distinct teams and mean passes per source and in total."""
    t = _tables(spark, root)
    return reports.source_coverage(t.silver_matches, t.silver_qualifiers, t.silver_team_stats)


SOURCE_COVERAGE_SQL = _more(SILVER_CTES, """,
src AS (SELECT * FROM (VALUES ('event_feed', 0), ('results_csv', 0), ('fixture_feed', 0),
                              (NULL, 1)) v(source, g)),
m AS (SELECT source FROM silver_matches UNION ALL SELECT source FROM silver_qualifiers)
SELECT s.source,
       (SELECT count(*) FROM m WHERE s.g = 1 OR m.source = s.source) AS matches,
       (SELECT count(*) FROM silver_team_stats t WHERE s.g = 1 OR t.source = s.source) AS stat_rows,
       (SELECT count(DISTINCT team) FROM silver_team_stats t
         WHERE s.g = 1 OR t.source = s.source) AS distinct_teams,
       (SELECT avg(passes) FROM silver_team_stats t WHERE s.g = 1 OR t.source = s.source) AS avg_passes
FROM src s
""")


def fixture_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Total and finished fixtures per confederation file of the fixture feed."""
    raw = _tables(spark, root).raw
    return reports.fixture_status_counts(raw.api_fixtures, raw.feed_manifest)


FIXTURE_STATUS_COUNTS_SQL = """
SELECT f.file_name, any_value(m.confederation) AS confederation, count(*) AS fixtures,
       count(*) FILTER (WHERE f.fixture.status.short = 'FT') AS finished
FROM api_fixtures f LEFT JOIN feed_manifest m ON m.file_name = f.file_name
GROUP BY f.file_name
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each label in the shot and outcome training sets."""
    t = _tables(spark, root)
    return reports.class_balance(t.shot_features, t.outcome_training_set)


CLASS_BALANCE_SQL = _more(GOLD_CTES, """,
c AS (SELECT 'shots' AS dataset, is_goal AS label, count(*) AS rows FROM shot_features GROUP BY is_goal
      UNION ALL
      SELECT 'outcomes', label, count(*) FROM outcome_training_set GROUP BY label)
SELECT dataset, label, rows, rows / sum(rows) OVER (PARTITION BY dataset) AS share FROM c
""")


def raw_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per expected raw file: landed, records, distinct teams and (event feed) shots."""
    raw = _tables(spark, root).raw
    return reports.raw_integrity_report(raw.feed_manifest, raw.feed_matches, raw.match_events,
                                        raw.csv_results, raw.api_fixtures)


RAW_INTEGRITY_REPORT_SQL = """
WITH rec AS (
  SELECT m.file_name, m.source,
         CASE m.source
           WHEN 'event_feed' THEN (SELECT count(*) FROM feed_matches f WHERE f.file_name = m.file_name)
           WHEN 'results_csv' THEN (SELECT count(*) FROM csv_results)
           WHEN 'fixture_feed' THEN (SELECT count(*) FROM api_fixtures a WHERE a.file_name = m.file_name)
           ELSE 0 END AS records,
         CASE m.source
           WHEN 'event_feed' THEN (SELECT count(DISTINCT t) FROM (
               SELECT home_team.home_team_name AS t FROM feed_matches f WHERE f.file_name = m.file_name
               UNION ALL SELECT away_team.away_team_name FROM feed_matches f WHERE f.file_name = m.file_name))
           WHEN 'results_csv' THEN (SELECT count(DISTINCT t) FROM (
               SELECT home_team AS t FROM csv_results UNION ALL SELECT away_team FROM csv_results))
           WHEN 'fixture_feed' THEN (SELECT count(DISTINCT t) FROM (
               SELECT teams.home.name AS t FROM api_fixtures a WHERE a.file_name = m.file_name
               UNION ALL SELECT teams.away.name FROM api_fixtures a WHERE a.file_name = m.file_name))
           ELSE 0 END AS distinct_teams,
         CASE WHEN m.source = 'event_feed' THEN (
           SELECT count(DISTINCT e.id) FROM match_events e
           WHERE e.type.name = 'Shot'
             AND e.match_id IN (SELECT f.match_id FROM feed_matches f WHERE f.file_name = m.file_name))
         END AS shots
  FROM feed_manifest m)
SELECT file_name, source, records > 0 AS present, CAST(records AS BIGINT) AS records,
       CAST(distinct_teams AS BIGINT) AS distinct_teams, CAST(shots AS BIGINT) AS shots
FROM rec
"""


def fixture_summary(spark: SparkSession, root: str) -> DataFrame:
    """One flat summary line per fixture-feed record of any status."""
    return reports.fixture_summary(_tables(spark, root).raw.api_fixtures)


FIXTURE_SUMMARY_SQL = """
SELECT fixture.id AS fixture_id, file_name, fixture.date AS fixture_date,
       fixture.status.long AS status_long, teams.home.name AS home_team,
       teams.away.name AS away_team, goals.home AS home_goals, goals.away AS away_goals,
       CAST(len(statistics) AS BIGINT) AS stats_blocks
FROM api_fixtures
"""


def pending_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Tournament matches whose event file has not landed yet."""
    raw = _tables(spark, root).raw
    return reports.pending_event_files(raw.feed_matches, raw.match_events)


PENDING_EVENT_FILES_SQL = """
SELECT match_id, file_name FROM feed_matches
WHERE match_id NOT IN (SELECT DISTINCT match_id FROM match_events WHERE match_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY landed_at, file_name) = 1
"""


def match_xg(spark: SparkSession, root: str) -> DataFrame:
    """Per tournament match and side: shots, xG and xG against from provider xG."""
    t = _tables(spark, root)
    return reports.match_xg(t.silver_matches, t.silver_shots)


_MATCH_XG_CTE = """,
match_xg AS (
  SELECT m.match_id, s.is_home, s.team_id, s.team, m.match_date,
         (SELECT count(*) FROM silver_shots x WHERE x.match_id = m.match_id AND x.team_id = s.team_id) AS shots,
         COALESCE((SELECT sum(provider_xg) FROM silver_shots x
                   WHERE x.match_id = m.match_id AND x.team_id = s.team_id), 0.0) AS xg,
         COALESCE((SELECT sum(provider_xg) FROM silver_shots x
                   WHERE x.match_id = m.match_id AND x.team_id = s.opp_id), 0.0) AS xga
  FROM silver_matches m,
       LATERAL (SELECT true AS is_home, m.home_team_id AS team_id, m.home_team AS team,
                       m.away_team_id AS opp_id
                UNION ALL
                SELECT false, m.away_team_id, m.away_team, m.home_team_id) s)
"""

MATCH_XG_SQL = _more(SILVER_CTES, _MATCH_XG_CTE + "SELECT * FROM match_xg")


def prior_xg_form(spark: SparkSession, root: str) -> DataFrame:
    """Each side's mean xG and xGA per game over that team's earlier matches."""
    t = _tables(spark, root)
    return reports.prior_xg_form(reports.match_xg(t.silver_matches, t.silver_shots),
                                 t.silver_matches)


PRIOR_XG_FORM_SQL = _more(SILVER_CTES, _MATCH_XG_CTE + """,
side AS (
  SELECT m.match_id, m.match_date, 'h' AS s, m.home_team_id AS team_id FROM silver_matches m
  UNION ALL SELECT m.match_id, m.match_date, 'a', m.away_team_id FROM silver_matches m),
prior AS (
  SELECT side.match_id, side.s, count(r.match_id) AS games, avg(r.xg) AS pxg, avg(r.xga) AS pxga
  FROM side LEFT JOIN match_xg r
    ON r.team_id = side.team_id
   AND (r.match_date < side.match_date
        OR (r.match_date = side.match_date AND r.match_id < side.match_id))
  GROUP BY side.match_id, side.s)
SELECT m.match_id, h.games AS home_prior_games, h.pxg AS home_prior_xg, h.pxga AS home_prior_xga,
       a.games AS away_prior_games, a.pxg AS away_prior_xg, a.pxga AS away_prior_xga
FROM silver_matches m
JOIN prior h ON h.match_id = m.match_id AND h.s = 'h'
JOIN prior a ON a.match_id = m.match_id AND a.s = 'a'
""")


def calibration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Mean provider xG and goal rate in ten right-closed probability bins."""
    return evaluation.calibration_curve(_tables(spark, root).silver_shots,
                                        "provider_xg", "is_goal")


CALIBRATION_CURVE_SQL = _more(SILVER_CTES, """,
b AS (SELECT provider_xg AS p, is_goal AS y,
             CASE """ + " ".join(f"WHEN provider_xg <= {k}/10 THEN {k}" for k in range(1, 11)) + """
             END AS bin
      FROM silver_shots WHERE provider_xg IS NOT NULL)
SELECT CAST(bin AS BIGINT) AS bin, avg(p) AS mean_predicted, avg(CAST(y AS DOUBLE)) AS observed_rate,
       count(*) AS rows
FROM b WHERE bin IS NOT NULL GROUP BY bin
""")


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of provider xG per goal class, 30 bins over each class's range."""
    return evaluation.score_histogram(_tables(spark, root).silver_shots,
                                      "provider_xg", "is_goal")


SCORE_HISTOGRAM_SQL = _more(SILVER_CTES, """,
s AS (SELECT is_goal, provider_xg AS x FROM silver_shots WHERE provider_xg IS NOT NULL),
r AS (SELECT is_goal, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
      FROM s GROUP BY is_goal),
cells AS (SELECT r.is_goal, b.bin, r.lo + (b.bin - 1) * ((r.hi - r.lo) / 30) AS lower,
                 r.lo + b.bin * ((r.hi - r.lo) / 30) AS upper
          FROM r, (SELECT CAST(range AS BIGINT) AS bin FROM range(1, 31)) b)
SELECT c.is_goal, c.bin, c.lower, c.upper,
       (SELECT count(*) FROM s WHERE s.is_goal = c.is_goal AND s.x >= c.lower
           AND (s.x < c.upper OR (c.bin = 30 AND s.x <= c.upper))) AS rows
FROM cells c
""")


#: CTEs computing, from silver_shots, exact AUC rows per year and overall by
#: counting every (goal, non-goal) pair, ties counting one half.
AUC_PAIR_CTES = """,
s AS (SELECT year, provider_xg AS p, is_goal AS y FROM silver_shots WHERE provider_xg IS NOT NULL),
scoped AS (SELECT 1 AS scope, year, p, y FROM s UNION ALL SELECT 0, NULL, p, y FROM s),
counts AS (SELECT scope, year, CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS positives,
                  CAST(count(*) FILTER (WHERE y <> 1) AS BIGINT) AS negatives
           FROM scoped GROUP BY scope, year),
pairs AS (
  SELECT pos.scope, pos.year,
         sum(CASE WHEN pos.p > neg.p THEN 1.0 WHEN pos.p = neg.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM scoped pos JOIN scoped neg
    ON pos.scope = neg.scope AND pos.year IS NOT DISTINCT FROM neg.year
  WHERE pos.y = 1 AND neg.y <> 1
  GROUP BY pos.scope, pos.year),
auc_rows AS (
  SELECT c.year,
         CASE WHEN c.positives > 0 AND c.negatives > 0
              THEN COALESCE(p.wins, 0) / (c.positives * c.negatives) END AS auc,
         c.positives, c.negatives
  FROM counts c LEFT JOIN pairs p ON p.scope = c.scope AND p.year IS NOT DISTINCT FROM c.year)
"""


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of provider xG as a goal score, per edition and overall."""
    return evaluation.roc_auc(_tables(spark, root).silver_shots, "provider_xg", "is_goal", "year")


ROC_AUC_SQL = _more(SILVER_CTES, AUC_PAIR_CTES + "SELECT * FROM auc_rows")


def approx_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """ROC AUC of provider xG from binned scores (bounded work), per edition and overall."""
    return evaluation.approx_roc_auc(_tables(spark, root).silver_shots,
                                     "provider_xg", "is_goal", "year")


def binary_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Brier score, log loss and AUC of provider xG, with row and goal counts."""
    return evaluation.binary_metrics(_tables(spark, root).silver_shots, "provider_xg", "is_goal")


BINARY_METRICS_SQL = _more(SILVER_CTES, """,
s AS (SELECT provider_xg AS p, CAST(is_goal AS DOUBLE) AS y,
             least(greatest(provider_xg, 1e-15), 1 - 1e-15) AS q
      FROM silver_shots WHERE provider_xg IS NOT NULL),
pairs AS (SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS wins
          FROM s a JOIN s b ON a.y = 1 AND b.y <> 1)
SELECT round_even(avg((p - y) * (p - y)) * 10000, 0) / 10000 AS brier,
       round_even(avg(-(y * ln(q) + (1 - y) * ln(1 - q))) * 10000, 0) / 10000 AS log_loss,
       round_even((SELECT wins FROM pairs) / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y <> 1)) * 10000, 0)
         / 10000 AS auc,
       count(*) AS rows, CAST(sum(y) AS BIGINT) AS goals
FROM s
""")


def shot_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Goal class weight for xG training: non-goals / goals over all shots."""
    return evaluation.class_weights(_tables(spark, root).shot_features, "is_goal")


SHOT_CLASS_WEIGHTS_SQL = _more(GOLD_CTES, """
SELECT CAST(count(*) FILTER (WHERE is_goal = 0) AS BIGINT) AS negatives,
       CAST(count(*) FILTER (WHERE is_goal = 1) AS BIGINT) AS positives,
       CASE WHEN count(*) FILTER (WHERE is_goal = 1) > 0
            THEN count(*) FILTER (WHERE is_goal = 0) / count(*) FILTER (WHERE is_goal = 1) END AS positive_weight
FROM shot_features
""")


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded 80/20 train-test assignment of shots, stratified by goal."""
    shots = _tables(spark, root).shot_features.select("event_id", "is_goal")
    return sampling.stratified_split(shots, "event_id", "is_goal")


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Seeded assignment of shots to five folds, stratified by goal."""
    shots = _tables(spark, root).shot_features.select("event_id", "is_goal")
    return sampling.stratified_folds(shots, "event_id", "is_goal")


def grade_xg_auc(spark: SparkSession, root: str) -> DataFrame:
    """Grades of the provider xG's AUC per edition and overall."""
    auc = roc_auc(spark, root)
    return auc.select(F.lit("xg").alias("model"), "year", F.lit("auc").alias("metric"),
                      F.col("auc").alias("value"),
                      evaluation.grade(F.lit("auc"), F.col("auc")).alias("grade"))


def match_report(spark: SparkSession, root: str) -> DataFrame:
    """Match page: score, possession, shots and xG of both sides, unknown figures null."""
    t = _tables(spark, root)
    return reports.match_report(t.silver_matches, t.silver_shots, t.event_team_stats)


MATCH_REPORT_SQL = _more(SILVER_CTES, _MATCH_XG_CTE + """,
p AS (SELECT match_id, sum(passes) FILTER (WHERE is_home) AS hp, sum(passes) FILTER (WHERE NOT is_home) AS ap
      FROM event_team_stats GROUP BY match_id)
SELECT m.match_id, m.year, m.match_date, m.stage, m.home_team, m.away_team, m.home_goals, m.away_goals,
       CASE WHEN hp + ap > 0 THEN round_even(hp / (hp + ap) * 100.0 * 10, 0) / 10 END AS home_possession,
       CASE WHEN hp + ap > 0 THEN round_even(ap / (hp + ap) * 100.0 * 10, 0) / 10 END AS away_possession,
       CASE WHEN p.match_id IS NOT NULL THEN h.shots END AS home_shots,
       CASE WHEN p.match_id IS NOT NULL THEN a.shots END AS away_shots,
       CASE WHEN p.match_id IS NOT NULL THEN h.xg END AS home_xg,
       CASE WHEN p.match_id IS NOT NULL THEN a.xg END AS away_xg
FROM silver_matches m LEFT JOIN p ON p.match_id = m.match_id
JOIN match_xg h ON h.match_id = m.match_id AND h.is_home
JOIN match_xg a ON a.match_id = m.match_id AND NOT a.is_home
""")


def player_finishing(spark: SparkSession, root: str) -> DataFrame:
    """Per player: shots, goals, expected goals and goals above or below expectation."""
    t = _tables(spark, root)
    return reports.player_finishing(t.silver_shots, t.raw.match_events)


PLAYER_FINISHING_SQL = _more(SILVER_CTES, """
SELECT e.player.id AS player_id, s.team_id, min(s.player) AS player, min(s.team) AS team,
       count(*) AS shots, CAST(sum(s.is_goal) AS BIGINT) AS goals, COALESCE(sum(s.provider_xg), 0.0) AS xg,
       COALESCE(sum(s.is_goal - s.provider_xg), 0.0) AS goals_above_xg
FROM silver_shots s JOIN ev e ON e.id = s.event_id AND CAST(e.match_id AS VARCHAR) = s.match_id
WHERE e.player.id IS NOT NULL
GROUP BY e.player.id, s.team_id
""")


def team_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every team's strength in goals per match, over tournament and qualifier matches."""
    t = _tables(spark, root)
    columns = ["home_team", "away_team", "home_goals", "away_goals"]
    return ratings.team_strength_ratings(t.silver_matches.select(columns).unionByName(
        silver.merge_qualifier_matches(t.silver_qualifiers).select(columns)))
