"""Reference SQL (DuckDB dialect) for the layer tables, used to test the Spark jobs.

Each constant is a list of common table expressions over the raw tables,
registered as views under their own names (feed_matches, match_events, ...).
Query modules append a final SELECT.  The SQL states what a table holds
directly and independently of the DataFrame code it checks.
"""

def number_sql(t: str) -> str:
    """Text read as a number; null, 'nan' or junk gives null."""
    return f"CASE WHEN isnan(TRY_CAST({t} AS DOUBLE)) THEN NULL ELSE TRY_CAST({t} AS DOUBLE) END"


def safe_double_sql(t: str) -> str:
    """Text read as a number; null, 'nan' or junk gives 0."""
    return f"COALESCE({number_sql(t)}, 0.0)"


def safe_long_sql(t: str) -> str:
    """Text read as a number truncated toward zero; null, 'nan' or junk gives 0."""
    return f"COALESCE(CAST(trunc({number_sql(t)}) AS BIGINT), 0)"


def mean1_sql(x: str) -> str:
    """Exact mean of the non-null values, rounded half-even to one decimal."""
    return (f"round_even(CAST(sum(CAST({x} AS DECIMAL(38, 6))) AS DOUBLE) / count({x}) * 10, 0) / 10")


MATCH_FEATURE_NAMES = [
    "stage_code",
    "home_points_pct", "home_goals_for_pg", "home_goals_against_pg",
    "home_avg_shots", "home_pass_accuracy", "home_avg_pressures",
    "away_points_pct", "away_goals_for_pg", "away_goals_against_pg",
    "away_avg_shots", "away_pass_accuracy", "away_avg_pressures",
    "home_qual_points_pct", "away_qual_points_pct",
    "diff_points_pct", "diff_goals_for", "diff_shots", "diff_qual_points_pct",
]


#: Rounding helpers: half-even rounding of x at one decimal is
#: round_even(x * 10, 0) / 10, the same arithmetic as the Spark side.
LOOKUP_CTES = """
team_alias AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE domain = 'team'),
stage_alias AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE domain = 'stage'),
body_alias AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE domain = 'body_part'),
play_alias AS (SELECT DISTINCT alias, canonical FROM name_aliases WHERE domain = 'play_type')
"""

BRONZE_CTES = LOOKUP_CTES + r""",
event_matches_landed AS (
  SELECT CAST(match_id AS VARCHAR) AS match_id, 'event_feed' AS source,
         'World Cup' AS competition,
         TRY_CAST(regexp_extract(file_name, '(\d{4})', 1) AS BIGINT) AS year,
         CAST(strptime(match_date, '%Y-%m-%d') AS TIMESTAMP) AS match_date,
         home_team.home_team_name AS home_team, away_team.away_team_name AS away_team,
         home_team.home_team_id AS home_team_id, away_team.away_team_id AS away_team_id,
         CAST(home_score AS BIGINT) AS home_goals, CAST(away_score AS BIGINT) AS away_goals,
         CASE WHEN home_score IS NULL OR away_score IS NULL THEN NULL
              WHEN home_score > away_score THEN 'win'
              WHEN home_score = away_score THEN 'draw' ELSE 'loss' END AS home_result,
         competition_stage.name AS stage, stadium.name AS stadium, landed_at
  FROM feed_matches
),
event_matches AS (SELECT * EXCLUDE (landed_at) FROM event_matches_landed),
first_event_matches AS (
  SELECT * FROM event_matches_landed
  QUALIFY row_number() OVER (PARTITION BY match_id
                             ORDER BY landed_at, home_goals NULLS LAST, away_goals NULLS LAST,
                                      year, match_date, home_team, away_team, stage, stadium) = 1
),
ev AS (SELECT DISTINCT ON (match_id, id) * FROM match_events),
event_shots AS (
  SELECT e.id AS event_id, m.match_id, 'event_feed' AS source, m.year, m.stage,
         m.home_team, m.away_team, e.team.name AS team, e.team.id AS team_id,
         e.player.name AS player, COALESCE(CAST(e.minute AS BIGINT), 0) AS minute,
         COALESCE(CAST(e.period AS BIGINT), 1) AS period,
         NULLIF(e.location[1], 0) AS x, NULLIF(e.location[2], 0) AS y,
         sqrt((NULLIF(e.location[1], 0) - 120) * (NULLIF(e.location[1], 0) - 120)
              + (NULLIF(e.location[2], 0) - 40) * (NULLIF(e.location[2], 0) - 40)) AS distance,
         abs(NULLIF(e.location[2], 0) - 40) / (120 - NULLIF(e.location[1], 0) + 0.0001) AS angle,
         COALESCE(e.under_pressure, false) AS under_pressure,
         e.shot.xg AS provider_xg, e.shot.body_part.name AS body_part,
         e.shot.type.name AS play_type, e.shot.technique.name AS technique,
         e.shot.outcome.name AS outcome,
         CAST(CASE WHEN e.shot.outcome.name = 'Goal' THEN 1 ELSE 0 END AS BIGINT) AS is_goal
  FROM ev e JOIN first_event_matches m ON CAST(e.match_id AS VARCHAR) = m.match_id
  WHERE e.type.name = 'Shot'
),
event_counts AS (
  SELECT CAST(match_id AS VARCHAR) AS match_id, team.id AS team_id,
         CAST(count(*) FILTER (WHERE type.name = 'Pass') AS BIGINT) AS passes,
         CAST(count(*) FILTER (WHERE type.name = 'Pass' AND pass.outcome IS NULL) AS BIGINT) AS passes_completed,
         CAST(count(*) FILTER (WHERE type.name = 'Shot') AS BIGINT) AS shots,
         CAST(count(*) FILTER (WHERE type.name = 'Shot' AND shot.outcome.name IN ('Goal', 'Saved')) AS BIGINT) AS shots_on_target,
         CAST(count(*) FILTER (WHERE type.name = 'Pressure') AS BIGINT) AS pressures,
         CAST(count(*) FILTER (WHERE type.name = 'Duel') AS BIGINT) AS duels,
         CAST(count(*) FILTER (WHERE type.name = 'Duel' AND duel.outcome.name IN ('Won', 'Success')) AS BIGINT) AS duels_won
  FROM ev GROUP BY ALL
),
event_sides AS (
  SELECT match_id, home_team_id AS team_id, source, competition, year, stage,
         home_team AS team, away_team AS opponent, true AS is_home,
         home_goals AS goals_for, away_goals AS goals_against, home_result AS result
  FROM first_event_matches WHERE match_id IN (SELECT match_id FROM event_counts)
  UNION ALL
  SELECT match_id, away_team_id, source, competition, year, stage,
         away_team, home_team, false, away_goals, home_goals,
         CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END
  FROM first_event_matches WHERE match_id IN (SELECT match_id FROM event_counts)
),
event_team_stats AS (
  SELECT s.match_id, s.team_id, s.source, s.competition, s.year, s.stage, s.team,
         s.opponent, s.is_home, s.goals_for, s.goals_against, s.result,
         COALESCE(c.passes, 0) AS passes,
         COALESCE(c.passes_completed, 0) AS passes_completed,
         CASE WHEN COALESCE(c.passes, 0) > 0
              THEN round_even(c.passes_completed / c.passes * 100.0 * 10, 0) / 10
              ELSE 0.0 END AS pass_accuracy,
         COALESCE(c.shots, 0) AS shots, COALESCE(c.shots_on_target, 0) AS shots_on_target,
         COALESCE(c.pressures, 0) AS pressures, COALESCE(c.duels, 0) AS duels,
         COALESCE(c.duels_won, 0) AS duels_won
  FROM event_sides s LEFT JOIN event_counts c
    ON s.match_id = c.match_id AND s.team_id = c.team_id
),
csv_lines AS (
  SELECT *,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(home_goals AS DOUBLE)) THEN NULL
                                  ELSE TRY_CAST(home_goals AS DOUBLE) END) AS BIGINT), 0) AS hg,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(away_goals AS DOUBLE)) THEN NULL
                                  ELSE TRY_CAST(away_goals AS DOUBLE) END) AS BIGINT), 0) AS ag,
         CASE result WHEN 'H' THEN 'win' WHEN 'D' THEN 'draw' WHEN 'A' THEN 'loss' END AS hr
  FROM csv_results
  WHERE lower(league_division) LIKE '%world cup - qualification%' AND season = '2026'
    AND result IN ('H', 'D', 'A')
),
csv_matches AS (
  SELECT 'csv_' || match_id AS match_id, 'results_csv' AS source,
         'World Cup Qualifiers' AS competition, CAST(2026 AS BIGINT) AS year,
         COALESCE(try_strptime(date, '%Y-%m-%d %H:%M'), try_strptime(date, '%Y-%m-%d'),
                  try_strptime(date, '%d/%m/%Y')) AS match_date,
         home_team, away_team, CAST(NULL AS BIGINT) AS home_team_id,
         CAST(NULL AS BIGINT) AS away_team_id, hg AS home_goals, ag AS away_goals,
         hr AS home_result, round AS stage, stadium
  FROM csv_lines
),
csv_side AS (
  SELECT 'csv_' || match_id AS match_id, true AS is_home, home_team AS team,
         away_team AS opponent, hg AS goals_for, ag AS goals_against, hr AS result, round,
         home_passes_total AS p_tot, home_passes_successful AS p_ok, home_passes_pct AS p_pct,
         home_shots_total AS s_tot, home_shots_on_target AS s_on, home_duels_won AS d_won,
         home_possession_pct AS poss, home_corners AS corners, home_yellow_cards AS yc,
         home_red_cards AS rc, home_fouls_committed AS fouls
  FROM csv_lines
  UNION ALL
  SELECT 'csv_' || match_id, false, away_team, home_team, ag, hg,
         CASE hr WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE hr END, round,
         away_passes_total, away_passes_successful, away_passes_pct, away_shots_total,
         away_shots_on_target, away_duels_won, away_possession_pct, away_corners,
         away_yellow_cards, away_red_cards, away_fouls_committed
  FROM csv_lines
),
csv_team_stats AS (
  SELECT match_id, is_home, 'results_csv' AS source, 'World Cup Qualifiers' AS competition,
         CAST(2026 AS BIGINT) AS year, round AS stage, CAST(NULL AS BIGINT) AS team_id,
         team, opponent, goals_for, goals_against, result,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(p_tot AS DOUBLE)) THEN NULL ELSE TRY_CAST(p_tot AS DOUBLE) END) AS BIGINT), 0) AS passes, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(p_ok AS DOUBLE)) THEN NULL ELSE TRY_CAST(p_ok AS DOUBLE) END) AS BIGINT), 0) AS passes_completed,
         COALESCE(CASE WHEN isnan(TRY_CAST(p_pct AS DOUBLE)) THEN NULL ELSE TRY_CAST(p_pct AS DOUBLE) END, 0.0) AS pass_accuracy, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(s_tot AS DOUBLE)) THEN NULL ELSE TRY_CAST(s_tot AS DOUBLE) END) AS BIGINT), 0) AS shots,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(s_on AS DOUBLE)) THEN NULL ELSE TRY_CAST(s_on AS DOUBLE) END) AS BIGINT), 0) AS shots_on_target, CAST(NULL AS BIGINT) AS pressures,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(d_won AS DOUBLE)) THEN NULL ELSE TRY_CAST(d_won AS DOUBLE) END) AS BIGINT), 0) AS duels, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(d_won AS DOUBLE)) THEN NULL ELSE TRY_CAST(d_won AS DOUBLE) END) AS BIGINT), 0) AS duels_won,
         COALESCE(CASE WHEN isnan(TRY_CAST(poss AS DOUBLE)) THEN NULL ELSE TRY_CAST(poss AS DOUBLE) END, 0.0) AS possession, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(corners AS DOUBLE)) THEN NULL ELSE TRY_CAST(corners AS DOUBLE) END) AS BIGINT), 0) AS corners,
         COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(yc AS DOUBLE)) THEN NULL ELSE TRY_CAST(yc AS DOUBLE) END) AS BIGINT), 0) AS yellow_cards, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(rc AS DOUBLE)) THEN NULL ELSE TRY_CAST(rc AS DOUBLE) END) AS BIGINT), 0) AS red_cards, COALESCE(CAST(trunc(CASE WHEN isnan(TRY_CAST(fouls AS DOUBLE)) THEN NULL ELSE TRY_CAST(fouls AS DOUBLE) END) AS BIGINT), 0) AS fouls
  FROM csv_side
),
fixture_rows AS (
  SELECT f.*, COALESCE(CAST(f.goals.home AS BIGINT), 0) AS hg,
         COALESCE(CAST(f.goals.away AS BIGINT), 0) AS ag
  FROM api_fixtures f WHERE f.fixture.status.short = 'FT'
),
fixture_matches AS (
  SELECT 'fixture_' || CAST(f.fixture.id AS VARCHAR) AS match_id, 'fixture_feed' AS source,
         'World Cup Qualifiers' AS competition, CAST(2026 AS BIGINT) AS year,
         timezone('UTC', TRY_CAST(f.fixture.date AS TIMESTAMPTZ)) AS match_date,
         f.teams.home.name AS home_team, f.teams.away.name AS away_team,
         f.teams.home.id AS home_team_id, f.teams.away.id AS away_team_id,
         f.hg AS home_goals, f.ag AS away_goals,
         CASE WHEN f.hg > f.ag THEN 'win' WHEN f.hg = f.ag THEN 'draw' ELSE 'loss' END AS home_result,
         COALESCE(f.league.round, 'qualification') AS stage, f.fixture.venue.name AS stadium,
         (SELECT any_value(m.confederation) FROM feed_manifest m
           WHERE m.file_name = f.file_name) AS confederation
  FROM fixture_rows f
),
fixture_team_stats AS (
  SELECT match_id, true AS is_home, source, competition, year, stage,
         home_team_id AS team_id, home_team AS team, away_team AS opponent,
         home_goals AS goals_for, away_goals AS goals_against, home_result AS result
  FROM fixture_matches
  UNION ALL
  SELECT match_id, false, source, competition, year, stage, away_team_id, away_team,
         home_team, away_goals, home_goals,
         CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END
  FROM fixture_matches
),
bronze_qualifiers AS (
  SELECT * FROM csv_matches
  UNION ALL
  SELECT * EXCLUDE (confederation) FROM fixture_matches
),
bronze_team_stats AS (
  SELECT match_id, is_home, source, competition, year, stage, team_id, team, opponent,
         goals_for, goals_against, result, passes, passes_completed, pass_accuracy, shots,
         shots_on_target, pressures, duels, duels_won, CAST(NULL AS DOUBLE) AS possession,
         CAST(NULL AS BIGINT) AS corners, CAST(NULL AS BIGINT) AS yellow_cards,
         CAST(NULL AS BIGINT) AS red_cards, CAST(NULL AS BIGINT) AS fouls
  FROM event_team_stats
  UNION ALL SELECT * FROM csv_team_stats
  UNION ALL
  SELECT *, CAST(NULL AS BIGINT) AS passes, CAST(NULL AS BIGINT) AS passes_completed,
         CAST(NULL AS DOUBLE) AS pass_accuracy, CAST(NULL AS BIGINT) AS shots,
         CAST(NULL AS BIGINT) AS shots_on_target, CAST(NULL AS BIGINT) AS pressures,
         CAST(NULL AS BIGINT) AS duels, CAST(NULL AS BIGINT) AS duels_won,
         CAST(NULL AS DOUBLE) AS possession, CAST(NULL AS BIGINT) AS corners,
         CAST(NULL AS BIGINT) AS yellow_cards, CAST(NULL AS BIGINT) AS red_cards,
         CAST(NULL AS BIGINT) AS fouls
  FROM fixture_team_stats
)
"""

SILVER_CTES = BRONZE_CTES + """,
silver_matches AS (
  SELECT m.match_id, m.source, m.competition, m.year, m.match_date,
         COALESCE(th.canonical, m.home_team) AS home_team,
         COALESCE(ta.canonical, m.away_team) AS away_team,
         m.home_team_id, m.away_team_id, m.home_goals, m.away_goals, m.home_result,
         COALESCE(st.canonical, m.stage) AS stage, COALESCE(m.stadium, 'not given') AS stadium,
         m.home_goals - m.away_goals AS goal_diff, CAST(0.8 AS DOUBLE) AS source_weight
  FROM first_event_matches m
  LEFT JOIN team_alias th ON th.alias = m.home_team
  LEFT JOIN team_alias ta ON ta.alias = m.away_team
  LEFT JOIN stage_alias st ON st.alias = m.stage
),
silver_shots AS (
  SELECT s.event_id, s.match_id, s.source, s.year, COALESCE(st.canonical, s.stage) AS stage,
         COALESCE(th.canonical, s.home_team) AS home_team,
         COALESCE(ta.canonical, s.away_team) AS away_team,
         COALESCE(tt.canonical, s.team) AS team, s.team_id, s.player, s.minute, s.period,
         s.x, s.y, s.distance, s.angle, s.under_pressure, s.provider_xg,
         COALESCE(bp.canonical, s.body_part, 'not given') AS body_part,
         COALESCE(pt.canonical, s.play_type, 'open_play') AS play_type,
         COALESCE(s.technique, 'Normal') AS technique, s.outcome, s.is_goal,
         CASE WHEN s.distance > 0 AND s.distance <= 6 THEN '0-6m'
              WHEN s.distance > 6 AND s.distance <= 11 THEN '6-11m'
              WHEN s.distance > 11 AND s.distance <= 18 THEN '11-18m'
              WHEN s.distance > 18 AND s.distance <= 25 THEN '18-25m'
              WHEN s.distance > 25 AND s.distance <= 35 THEN '25-35m'
              WHEN s.distance > 35 AND s.distance <= 130 THEN '35m+' END AS distance_band,
         CAST(CASE WHEN s.outcome IN ('Goal', 'Saved') THEN 1 ELSE 0 END AS BIGINT) AS on_target
  FROM event_shots s
  LEFT JOIN stage_alias st ON st.alias = s.stage
  LEFT JOIN team_alias th ON th.alias = s.home_team
  LEFT JOIN team_alias ta ON ta.alias = s.away_team
  LEFT JOIN team_alias tt ON tt.alias = s.team
  LEFT JOIN body_alias bp ON bp.alias = s.body_part
  LEFT JOIN play_alias pt ON pt.alias = s.play_type
  WHERE s.x IS NOT NULL AND s.y IS NOT NULL AND s.play_type IS DISTINCT FROM 'Penalty'
    AND s.distance <= 130
),
stats_named AS (
  SELECT b.match_id, COALESCE(tt.canonical, b.team) AS team, b.source, b.competition,
         b.year, COALESCE(st.canonical, b.stage) AS stage, b.team_id,
         COALESCE(tto.canonical, b.opponent) AS opponent, b.is_home, b.goals_for,
         b.goals_against, b.result,
         COALESCE(b.passes, 0) AS passes, COALESCE(b.passes_completed, 0) AS passes_completed,
         COALESCE(b.pass_accuracy, 0.0) AS pass_accuracy, COALESCE(b.shots, 0) AS shots,
         COALESCE(b.shots_on_target, 0) AS shots_on_target, b.pressures,
         COALESCE(b.duels, 0) AS duels, COALESCE(b.duels_won, 0) AS duels_won,
         COALESCE(b.possession, 0.0) AS possession, COALESCE(b.corners, 0) AS corners,
         COALESCE(b.yellow_cards, 0) AS yellow_cards, COALESCE(b.red_cards, 0) AS red_cards,
         COALESCE(b.fouls, 0) AS fouls
  FROM bronze_team_stats b
  LEFT JOIN team_alias tt ON tt.alias = b.team
  LEFT JOIN team_alias tto ON tto.alias = b.opponent
  LEFT JOIN stage_alias st ON st.alias = b.stage
),
silver_team_stats AS (
  SELECT *, shots - shots_on_target AS shots_off_target, duels - duels_won AS duels_lost,
         CASE WHEN duels = 0 THEN 0.0
              ELSE round_even(duels_won / duels * 100.0 * 10, 0) / 10 END AS duel_win_pct,
         CAST(CASE source WHEN 'event_feed' THEN 0.8 WHEN 'results_csv' THEN 0.5
                     WHEN 'fixture_feed' THEN 0.5 ELSE 0.3 END AS DOUBLE) AS source_weight
  FROM stats_named
  QUALIFY row_number() OVER (
    PARTITION BY match_id, team
    ORDER BY CASE source WHEN 'event_feed' THEN 0 WHEN 'results_csv' THEN 1
                         WHEN 'fixture_feed' THEN 2 ELSE 3 END,
             is_home DESC, goals_for NULLS LAST, goals_against NULLS LAST,
             opponent, passes, passes_completed, pass_accuracy, shots, possession) = 1
),
silver_qualifiers AS (
  SELECT q.match_id, q.source, q.competition, q.year, q.match_date,
         COALESCE(th.canonical, q.home_team) AS home_team,
         COALESCE(ta.canonical, q.away_team) AS away_team,
         q.home_team_id, q.away_team_id, q.home_goals, q.away_goals, q.home_result, q.stage,
         COALESCE(q.stadium, 'not given') AS stadium, q.home_goals - q.away_goals AS goal_diff,
         CAST(0.5 AS DOUBLE) AS source_weight
  FROM bronze_qualifiers q
  LEFT JOIN team_alias th ON th.alias = q.home_team
  LEFT JOIN team_alias ta ON ta.alias = q.away_team
)
"""

GOLD_CTES = SILVER_CTES + """,
teams AS (
  SELECT DISTINCT team FROM (
    SELECT home_team AS team FROM silver_matches UNION ALL SELECT away_team FROM silver_matches
    UNION ALL SELECT home_team FROM silver_qualifiers UNION ALL SELECT away_team FROM silver_qualifiers)
  WHERE team IS NOT NULL AND team <> 'nan'
),
tournament_standings AS (
  SELECT year, team, games, wins, draws, losses, 3 * wins + draws AS points, goals_for,
         goals_against, goals_for - goals_against AS goal_diff,
         round_even((3 * wins + draws) / (games * 3) * 100.0 * 10, 0) / 10 AS points_pct,
         avg_passes, avg_pass_accuracy, avg_shots, avg_shots_on_target, avg_pressures,
         avg_duels_won
  FROM (
    SELECT year, team, count(*) AS games,
           CAST(count(*) FILTER (WHERE result = 'win') AS BIGINT) AS wins,
           CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws,
           CAST(count(*) FILTER (WHERE result = 'loss') AS BIGINT) AS losses,
           CAST(sum(goals_for) AS BIGINT) AS goals_for,
           CAST(sum(goals_against) AS BIGINT) AS goals_against,
           round_even(CAST(sum(CAST(passes AS DECIMAL(38, 6))) AS DOUBLE) / count(passes) * 10, 0) / 10 AS avg_passes, round_even(CAST(sum(CAST(pass_accuracy AS DECIMAL(38, 6))) AS DOUBLE) / count(pass_accuracy) * 10, 0) / 10 AS avg_pass_accuracy,
           round_even(CAST(sum(CAST(shots AS DECIMAL(38, 6))) AS DOUBLE) / count(shots) * 10, 0) / 10 AS avg_shots, round_even(CAST(sum(CAST(shots_on_target AS DECIMAL(38, 6))) AS DOUBLE) / count(shots_on_target) * 10, 0) / 10 AS avg_shots_on_target,
           round_even(CAST(sum(CAST(pressures AS DECIMAL(38, 6))) AS DOUBLE) / count(pressures) * 10, 0) / 10 AS avg_pressures, round_even(CAST(sum(CAST(duels_won AS DECIMAL(38, 6))) AS DOUBLE) / count(duels_won) * 10, 0) / 10 AS avg_duels_won
    FROM silver_team_stats WHERE source = 'event_feed' GROUP BY year, team)
),
qual_teams AS (
  SELECT DISTINCT team FROM (
    SELECT home_team AS team FROM silver_qualifiers UNION ALL SELECT away_team FROM silver_qualifiers)
  WHERE team IS NOT NULL AND team <> 'nan'
),
qual_from_stats AS (
  SELECT team, count(*) AS games, CAST(count(*) FILTER (WHERE result = 'win') AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE result = 'draw') AS BIGINT) AS draws,
         CAST(count(*) FILTER (WHERE result = 'loss') AS BIGINT) AS losses,
         CAST(sum(goals_for) AS BIGINT) AS goals_for,
         CAST(sum(goals_against) AS BIGINT) AS goals_against,
         round_even(CAST(sum(CAST(passes AS DECIMAL(38, 6))) AS DOUBLE) / count(passes) * 10, 0) / 10 AS avg_passes, round_even(CAST(sum(CAST(pass_accuracy AS DECIMAL(38, 6))) AS DOUBLE) / count(pass_accuracy) * 10, 0) / 10 AS avg_pass_accuracy,
         round_even(CAST(sum(CAST(shots AS DECIMAL(38, 6))) AS DOUBLE) / count(shots) * 10, 0) / 10 AS avg_shots, round_even(CAST(sum(CAST(possession AS DECIMAL(38, 6))) AS DOUBLE) / count(possession) * 10, 0) / 10 AS avg_possession
  FROM silver_team_stats WHERE source IN ('results_csv', 'fixture_feed') GROUP BY team
),
qual_sides AS (
  SELECT home_team AS team, home_goals AS gf, away_goals AS ga, home_result AS r
  FROM silver_qualifiers
  UNION ALL
  SELECT away_team, away_goals, home_goals,
         CASE home_result WHEN 'win' THEN 'loss' WHEN 'loss' THEN 'win' ELSE home_result END
  FROM silver_qualifiers
),
qual_from_results AS (
  SELECT team, count(*) AS games, CAST(count(*) FILTER (WHERE r = 'win') AS BIGINT) AS wins,
         CAST(count(*) FILTER (WHERE r = 'draw') AS BIGINT) AS draws,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM qual_sides GROUP BY team
),
qualifier_standings AS (
  SELECT team, games, wins, draws, losses, 3 * wins + draws AS points, goals_for,
         goals_against, goals_for - goals_against AS goal_diff,
         CASE WHEN games = 0 THEN 0.0
              ELSE round_even((3 * wins + draws) / (games * 3) * 100.0 * 10, 0) / 10 END AS points_pct,
         avg_passes, avg_pass_accuracy, avg_shots, avg_possession
  FROM (
    SELECT t.team,
           CASE WHEN s.team IS NOT NULL THEN s.games ELSE COALESCE(r.games, 0) END AS games,
           CASE WHEN s.team IS NOT NULL THEN s.wins ELSE COALESCE(r.wins, 0) END AS wins,
           CASE WHEN s.team IS NOT NULL THEN s.draws ELSE COALESCE(r.draws, 0) END AS draws,
           CASE WHEN s.team IS NOT NULL THEN s.losses
                ELSE COALESCE(r.games, 0) - COALESCE(r.wins, 0) - COALESCE(r.draws, 0) END AS losses,
           CASE WHEN s.team IS NOT NULL THEN s.goals_for ELSE r.goals_for END AS goals_for,
           CASE WHEN s.team IS NOT NULL THEN s.goals_against ELSE r.goals_against END AS goals_against,
           CASE WHEN s.team IS NOT NULL THEN s.avg_passes ELSE 0.0 END AS avg_passes,
           CASE WHEN s.team IS NOT NULL THEN s.avg_pass_accuracy ELSE 0.0 END AS avg_pass_accuracy,
           CASE WHEN s.team IS NOT NULL THEN s.avg_shots ELSE 0.0 END AS avg_shots,
           CASE WHEN s.team IS NOT NULL THEN s.avg_possession ELSE 0.0 END AS avg_possession
    FROM qual_teams t
    LEFT JOIN qual_from_stats s ON s.team = t.team
    LEFT JOIN qual_from_results r ON r.team = t.team)
),
shot_features AS (
  SELECT event_id, distance, angle, minute, period,
         CAST(CASE WHEN under_pressure THEN 1 ELSE 0 END AS BIGINT) AS under_pressure,
         CAST(body_part = 'right_foot' AS BIGINT) AS body_right_foot,
         CAST(body_part = 'left_foot' AS BIGINT) AS body_left_foot,
         CAST(body_part = 'head' AS BIGINT) AS body_head,
         CAST(body_part = 'no_touch' AS BIGINT) AS body_no_touch,
         CAST(body_part NOT IN ('right_foot', 'left_foot', 'head', 'no_touch') AS BIGINT) AS body_other,
         CAST(play_type = 'open_play' AS BIGINT) AS play_open_play,
         CAST(play_type = 'corner' AS BIGINT) AS play_corner,
         CAST(play_type = 'free_kick' AS BIGINT) AS play_free_kick,
         CAST(play_type = 'kick_off' AS BIGINT) AS play_kick_off,
         CAST(play_type NOT IN ('open_play', 'corner', 'free_kick', 'kick_off') AS BIGINT) AS play_other,
         is_goal, provider_xg, match_id, year, stage
  FROM silver_shots
  WHERE distance IS NOT NULL AND angle IS NOT NULL AND minute IS NOT NULL AND period IS NOT NULL
),
tournament_match_features AS (
  SELECT m.match_id, m.year,
         CAST(CASE m.stage WHEN 'group' THEN 1 WHEN 'round_of_16' THEN 2
              WHEN 'quarter_final' THEN 3 WHEN 'semi_final' THEN 4 WHEN 'third_place' THEN 5
              WHEN 'final' THEN 6 ELSE 1 END AS DOUBLE) AS stage_code,
         h.points_pct AS home_points_pct,
         h.goals_for / greatest(h.games, 1) AS home_goals_for_pg,
         h.goals_against / greatest(h.games, 1) AS home_goals_against_pg,
         h.avg_shots AS home_avg_shots, h.avg_pass_accuracy AS home_pass_accuracy,
         h.avg_pressures AS home_avg_pressures,
         a.points_pct AS away_points_pct,
         a.goals_for / greatest(a.games, 1) AS away_goals_for_pg,
         a.goals_against / greatest(a.games, 1) AS away_goals_against_pg,
         a.avg_shots AS away_avg_shots, a.avg_pass_accuracy AS away_pass_accuracy,
         a.avg_pressures AS away_avg_pressures,
         COALESCE(hq.points_pct, 50.0) AS home_qual_points_pct,
         COALESCE(aq.points_pct, 50.0) AS away_qual_points_pct,
         h.points_pct - a.points_pct AS diff_points_pct,
         CAST(h.goals_for - a.goals_for AS DOUBLE) AS diff_goals_for,
         h.avg_shots - a.avg_shots AS diff_shots,
         COALESCE(hq.points_pct, 50.0) - COALESCE(aq.points_pct, 50.0) AS diff_qual_points_pct,
         CAST(CASE m.home_result WHEN 'win' THEN 1 WHEN 'loss' THEN -1 ELSE 0 END AS BIGINT) AS label
  FROM silver_matches m
  JOIN tournament_standings h ON h.year = m.year AND h.team = m.home_team
  JOIN tournament_standings a ON a.year = m.year AND a.team = m.away_team
  LEFT JOIN qualifier_standings hq ON hq.team = m.home_team
  LEFT JOIN qualifier_standings aq ON aq.team = m.away_team
),
qualifier_match_features AS (
  SELECT q.match_id, CAST(2026 AS BIGINT) AS year, CAST(1.0 AS DOUBLE) AS stage_code,
         h.points_pct AS home_points_pct,
         h.goals_for / greatest(h.games, 1) AS home_goals_for_pg,
         h.goals_against / greatest(h.games, 1) AS home_goals_against_pg,
         h.avg_shots AS home_avg_shots, h.avg_pass_accuracy AS home_pass_accuracy,
         CAST(0.0 AS DOUBLE) AS home_avg_pressures,
         a.points_pct AS away_points_pct,
         a.goals_for / greatest(a.games, 1) AS away_goals_for_pg,
         a.goals_against / greatest(a.games, 1) AS away_goals_against_pg,
         a.avg_shots AS away_avg_shots, a.avg_pass_accuracy AS away_pass_accuracy,
         CAST(0.0 AS DOUBLE) AS away_avg_pressures,
         h.points_pct AS home_qual_points_pct, a.points_pct AS away_qual_points_pct,
         h.points_pct - a.points_pct AS diff_points_pct,
         h.goals_for / greatest(h.games, 1) - a.goals_for / greatest(a.games, 1) AS diff_goals_for,
         h.avg_shots - a.avg_shots AS diff_shots,
         h.points_pct - a.points_pct AS diff_qual_points_pct,
         CAST(CASE q.home_result WHEN 'win' THEN 1 WHEN 'loss' THEN -1 ELSE 0 END AS BIGINT) AS label,
         CAST(0.5 AS DOUBLE) AS weight
  FROM silver_qualifiers q
  JOIN qualifier_standings h ON h.team = q.home_team
  JOIN qualifier_standings a ON a.team = q.away_team
),
outcome_training_set AS (
  SELECT match_id, year,
         """ + ",\n         ".join(f"COALESCE({f}, 0.0) AS {f}" for f in MATCH_FEATURE_NAMES) + """,
         label, weight, origin,
         CAST(CASE label WHEN -1 THEN 0 WHEN 0 THEN 1 WHEN 1 THEN 2 END AS BIGINT) AS class_index
  FROM (
    SELECT *, CAST(0.8 AS DOUBLE) AS weight, 'tournament' AS origin FROM tournament_match_features
    UNION ALL
    SELECT *, 'qualifier' AS origin FROM qualifier_match_features)
)
"""

def with_ctes(ctes: str, final_select: str) -> str:
    """Reference SQL: the given CTE list followed by a final SELECT."""
    return "WITH " + ctes.strip() + "\n" + final_select.strip()
