"""Tactical queries over the events of tournament matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog.base_sql import BRONZE_CTES, with_ctes
from touchline.catalog.tables import FootballTables, dataset_workspace
from touchline.operators import tactics
from touchline.sources.layers import read_layer_table, write_layer_table


def score_state_profile(spark: SparkSession, root: str) -> DataFrame:
    """What each team and its opponents do while it is leading, level and trailing."""
    raw = FootballTables.from_parquet(spark, root).raw
    return tactics.score_state_profile(raw.match_events, raw.feed_matches)


SCORE_STATE_PROFILE_SQL = with_ctes(BRONZE_CTES, """
SELECT year, team_id, state,
       CAST(count(*) FILTER (WHERE own AND kind = 'Pass') AS BIGINT) AS passes,
       CAST(count(*) FILTER (WHERE NOT own AND kind = 'Pass') AS BIGINT) AS passes_against,
       CAST(count(*) FILTER (WHERE own AND kind = 'Pressure') AS BIGINT) AS pressures,
       CAST(count(*) FILTER (WHERE NOT own AND kind = 'Pressure') AS BIGINT) AS pressures_against,
       CAST(count(*) FILTER (WHERE own AND kind = 'Shot') AS BIGINT) AS shots,
       CAST(count(*) FILTER (WHERE NOT own AND kind = 'Shot') AS BIGINT) AS shots_against,
       COALESCE(sum(xg) FILTER (WHERE own), 0.0) AS xg,
       COALESCE(sum(xg) FILTER (WHERE NOT own), 0.0) AS xg_against
FROM (
  SELECT p.year, side.team_id, p.kind, p.xg, p.by = side.team_id AS own,
         CASE sign(sum(CASE WHEN NOT p.goal THEN 0 WHEN p.by = side.team_id THEN 1 ELSE -1 END)
                   OVER (PARTITION BY p.match_id, side.team_id ORDER BY p.event_index
                         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              WHEN 1 THEN 'leading' WHEN -1 THEN 'trailing' ELSE 'level' END AS state
  FROM (SELECT m.year, m.match_id, e.event_index, e.team.id AS by, e.type.name AS kind,
               CASE WHEN e.type.name = 'Shot' THEN e.shot.xg END AS xg,
               e.type.name = 'Shot' AND COALESCE(e.shot.outcome.name = 'Goal', false) AS goal, m.home_team_id, m.away_team_id
        FROM ev e JOIN first_event_matches m ON CAST(e.match_id AS VARCHAR) = m.match_id
        WHERE e.period BETWEEN 1 AND 4 AND m.home_team_id <> m.away_team_id
          AND e.team.id IN (m.home_team_id, m.away_team_id)) p,
       LATERAL (SELECT unnest([p.home_team_id, p.away_team_id]) AS team_id) side)
GROUP BY year, team_id, state
""")


def pass_links(spark: SparkSession, root: str) -> DataFrame:
    """Write how often each player passed to each other one of the team; return the table."""
    raw, out = FootballTables.from_parquet(spark, root).raw, dataset_workspace(spark, root, "tactics")
    write_layer_table(tactics.pass_links(raw.match_events, raw.feed_matches), out, "gold", "pass_links")
    return read_layer_table(spark, out, "gold", "pass_links")


PASS_LINKS_SQL = with_ctes(BRONZE_CTES, """
SELECT m.year, e.team.id AS team_id, e.player.id AS passer, n.player.id AS receiver, count(*) AS passes,
       min(e.player.name) AS passer_name, min(n.player.name) AS receiver_name
FROM ev e JOIN first_event_matches m ON CAST(e.match_id AS VARCHAR) = m.match_id
JOIN (SELECT match_id, event_index, lag(event_index) OVER (PARTITION BY match_id ORDER BY event_index) AS before
      FROM (SELECT DISTINCT match_id, event_index FROM ev)) step ON step.match_id = e.match_id AND step.before = e.event_index
JOIN (SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY match_id, event_index ORDER BY id) = 1) n
  ON n.match_id = step.match_id AND n.event_index = step.event_index
WHERE e.type.name = 'Pass' AND n.type.name = 'Ball Receipt*' AND n.team.id = e.team.id AND n.player.id <> e.player.id
GROUP BY ALL
""")


def passing_network(spark: SparkSession, root: str) -> DataFrame:
    """Who is central to each team's passing, from the written pass links."""
    return tactics.passing_network(pass_links(spark, root))


def ball_moves(spark: SparkSession, root: str) -> DataFrame:
    """Write where each player took the ball from and to; return the table."""
    raw, out = FootballTables.from_parquet(spark, root).raw, dataset_workspace(spark, root, "tactics")
    write_layer_table(tactics.ball_moves(raw.match_events, raw.feed_matches), out, "gold", "ball_moves")
    return read_layer_table(spark, out, "gold", "ball_moves")


BALL_MOVES_SQL = with_ctes(BRONZE_CTES, """
SELECT year, team_id, player_id, zone, CASE WHEN kind <> 'Shot' AND next_team = team_id THEN next_zone END AS target,
       count(*) AS actions, count(*) FILTER (WHERE kind = 'Shot') AS shots,
       count(*) FILTER (WHERE kind = 'Shot' AND outcome = 'Goal') AS goals, min(player) AS player
FROM (SELECT *, lead(team_id) OVER following AS next_team, lead(zone) OVER following AS next_zone
      FROM (SELECT m.year, e.match_id, e.event_index, e.id, e.type.name AS kind, e.team.id AS team_id, e.player.id AS player_id,
                   e.player.name AS player, e.shot.outcome.name AS outcome,
                   CASE WHEN e.location[1] BETWEEN 0 AND 120 AND e.location[2] BETWEEN 0 AND 80
                        THEN CAST(least(floor(e.location[1] / 10), 11) * 8 + least(floor(e.location[2] / 10), 7) AS INT) END AS zone
            FROM ev e JOIN first_event_matches m ON CAST(e.match_id AS VARCHAR) = m.match_id
            WHERE e.period BETWEEN 1 AND 4 AND e.type.name <> 'Pressure')
      WINDOW following AS (PARTITION BY match_id ORDER BY event_index, id))
WHERE kind IN ('Pass', 'Carry', 'Shot') AND zone IS NOT NULL
GROUP BY ALL
""")


def player_threat(spark: SparkSession, root: str) -> DataFrame:
    """How much each player's passes and carries raised the chance of a goal, from the written ball moves."""
    return tactics.player_threat(ball_moves(spark, root))
