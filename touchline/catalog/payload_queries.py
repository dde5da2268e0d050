"""Queries over the landed daily API responses (raw_payloads)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog.tables import FootballTables, dataset_workspace
from touchline.sources import payloads as envelopes
from touchline.sources.layers import (
    layer_path,
    read_layer_table,
    read_table,
    table_exists,
    write_layer_table,
    write_table,
)


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return FootballTables.from_parquet(spark, root).raw.raw_payloads


#: Envelope checks shared by the reference SQL below: a body is accepted when
#: it is valid JSON whose errors member is absent, null, {} or [].
_OPENED_ENVELOPES_SQL = """
WITH opened AS (
  SELECT p.*,
         CASE WHEN NOT json_valid(p.body) THEN 'invalid_json'
              WHEN json_extract(p.body, '$.errors') IS NULL
                OR json_type(json_extract(p.body, '$.errors')) = 'NULL'
                OR CAST(json_extract(p.body, '$.errors') AS VARCHAR) IN ('{}', '[]') THEN NULL
              ELSE 'errors' END AS reject_reason
  FROM raw_payloads p),
items AS (
  SELECT o.path, o.landed_at, o.kind, o.pull_date, CAST(i.k - 1 AS BIGINT) AS pos,
         json_extract(o.body, '$.response[' || CAST(i.k - 1 AS VARCHAR) || ']') AS item
  FROM (SELECT *, CASE WHEN json_type(json_extract(body, '$.response')) = 'ARRAY'
                       THEN CAST(json_array_length(json_extract(body, '$.response')) AS BIGINT) ELSE 0 END AS n
        FROM opened WHERE reject_reason IS NULL) o,
       LATERAL (SELECT unnest(range(1, o.n + 1)) AS k) i)
"""


def unwrap_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Response items of accepted envelopes; rejected envelopes with their reason."""
    return envelopes.unwrap_envelopes(_payloads(spark, root))


UNWRAP_ENVELOPES_SQL = _OPENED_ENVELOPES_SQL + """
SELECT path, timezone('UTC', landed_at) AS landed_at, kind, pos, CAST(item AS VARCHAR) AS item,
       CAST(NULL AS VARCHAR) AS reject_reason
FROM items
UNION ALL
SELECT path, timezone('UTC', landed_at), kind, NULL, NULL, reject_reason
FROM opened WHERE reject_reason IS NOT NULL
"""


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store rejected responses in a table of their own, with the time they were made good."""
    out = dataset_workspace(spark, root, "landing")
    write_layer_table(envelopes.rejected_payloads(_payloads(spark, root)), out, "raw", "rejected")
    return read_layer_table(spark, out, "raw", "rejected")


PAYLOAD_QUARANTINE_SQL = _OPENED_ENVELOPES_SQL + """
SELECT o.path, timezone('UTC', o.landed_at) AS landed_at, o.pull_date, o.kind, o.reject_reason, o.body,
       (SELECT timezone('UTC', min(a.landed_at)) FROM opened a
        WHERE a.path = o.path AND a.reject_reason IS NULL AND a.landed_at > o.landed_at) AS replaced_at
FROM opened o WHERE o.reject_reason IS NOT NULL
"""


def land_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Store the latest copy of every landed file by pull date and kind; return the table."""
    table = layer_path(dataset_workspace(spark, root, "landing"), "raw", "payloads")
    return envelopes.land_raw_payloads(_payloads(spark, root), table)


LAND_RAW_PAYLOADS_SQL = """
SELECT path, pull_date, kind, timezone('UTC', landed_at) AS landed_at, body
FROM raw_payloads
QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1
"""


def latest_fixture_state(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every fixture from the daily pulls, upserted into a fixture table."""
    table = layer_path(dataset_workspace(spark, root, "state"), "fixtures", "current")
    return upsert_fixture_state(spark, _payloads(spark, root), table)


def upsert_fixture_state(spark: SparkSession, payloads: DataFrame, table: str) -> DataFrame:
    """Merge the pulls' latest fixture rows into the keyed table at ``table``."""
    updates = envelopes.latest_fixture_state(payloads)
    current = read_table(spark, table).select(*updates.columns) if table_exists(spark, table) else None
    return write_table(envelopes.merge_fixture_state(current, updates), table)


LATEST_FIXTURE_STATE_SQL = _OPENED_ENVELOPES_SQL + """
SELECT CAST(json_extract(item, '$.fixture.id') AS BIGINT) AS fixture_id,
       json_extract_string(item, '$.fixture.status.short') AS status_short,
       json_extract_string(item, '$.teams.home.name') AS home_team,
       json_extract_string(item, '$.teams.away.name') AS away_team,
       TRY_CAST(json_extract_string(item, '$.goals.home') AS BIGINT) AS home_goals,
       TRY_CAST(json_extract_string(item, '$.goals.away') AS BIGINT) AS away_goals,
       path, timezone('UTC', landed_at) AS landed_at
FROM items
WHERE kind = 'fixtures' AND json_extract(item, '$.fixture.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(item, '$.fixture.id') AS BIGINT)
                           ORDER BY landed_at DESC, path DESC, pos DESC) = 1
"""


def build_daily_team_stats(spark: SparkSession, root: str) -> DataFrame:
    """Write the team statistics of finished fixtures from the landed responses; return the table."""
    out = dataset_workspace(spark, root, "state")
    write_layer_table(envelopes.daily_team_stats(_payloads(spark, root)), out, "fixtures", "team_stats")
    return read_layer_table(spark, out, "fixtures", "team_stats")


def build_daily_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Write the goals, cards and substitutions of finished fixtures from the landed responses; return the table."""
    out = dataset_workspace(spark, root, "state")
    write_layer_table(envelopes.daily_incidents(_payloads(spark, root)), out, "fixtures", "incidents")
    return read_layer_table(spark, out, "fixtures", "incidents")


BUILD_DAILY_INCIDENTS_SQL = _OPENED_ENVELOPES_SQL + """,
fixture AS (
  SELECT CAST(json_extract(item, '$.fixture.id') AS BIGINT) AS fixture_id, item
  FROM items WHERE kind = 'fixtures' AND json_extract(item, '$.fixture.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(item, '$.fixture.id') AS BIGINT)
                             ORDER BY landed_at DESC, path DESC, pos DESC) = 1),
latest AS (
  SELECT path, landed_at, regexp_extract(path, '/events_([^/]*)\\.json$', 1) AS file_id
  FROM opened WHERE kind = 'events' AND reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at DESC, path DESC) = 1)
SELECT f.fixture_id, i.pos,
       TRY_CAST(json_extract_string(i.item, '$.time.elapsed') AS BIGINT) AS minute,
       TRY_CAST(json_extract_string(i.item, '$.time.extra') AS BIGINT) AS extra,
       TRY_CAST(json_extract_string(i.item, '$.team.id') AS BIGINT) AS team_id,
       CASE WHEN json_extract_string(i.item, '$.team.id') = json_extract_string(f.item, '$.teams.home.id') THEN true
            WHEN json_extract_string(i.item, '$.team.id') = json_extract_string(f.item, '$.teams.away.id') THEN false END AS is_home,
       json_extract_string(i.item, '$.player.name') AS player, json_extract_string(i.item, '$.type') AS type,
       json_extract_string(i.item, '$.detail') AS detail
FROM fixture f JOIN latest l ON l.file_id = CAST(f.fixture_id AS VARCHAR)
JOIN items i ON i.path = l.path AND i.landed_at = l.landed_at
WHERE json_extract_string(f.item, '$.fixture.status.short') = 'FT'
"""


def _statistic_sql(column: str, name: str, whole: bool) -> str:
    entry = ("list_extract(list_filter(CAST(json_extract(item, '$.statistics') AS JSON[]), "
             f"lambda x: json_extract_string(x, '$.type') = '{name}'), 1)")
    number = (f"TRY_CAST(regexp_extract(json_extract_string({entry}, '$.value'), "
              f"'{envelopes.STATISTIC_VALUE}', 1) AS DOUBLE)")
    return f"CAST(trunc({number}) AS BIGINT) AS {column}" if whole else f"{number} AS {column}"


BUILD_DAILY_TEAM_STATS_SQL = _OPENED_ENVELOPES_SQL + """,
fixture AS (
  SELECT CAST(json_extract(item, '$.fixture.id') AS BIGINT) AS fixture_id, item,
         COALESCE(TRY_CAST(json_extract_string(item, '$.goals.home') AS BIGINT), 0) AS hg,
         COALESCE(TRY_CAST(json_extract_string(item, '$.goals.away') AS BIGINT), 0) AS ag
  FROM items WHERE kind = 'fixtures' AND json_extract(item, '$.fixture.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CAST(json_extract(item, '$.fixture.id') AS BIGINT)
                             ORDER BY landed_at DESC, path DESC, pos DESC) = 1),
side AS (
  SELECT fixture_id, true AS is_home, json_extract(item, '$.teams.home') AS own,
         json_extract(item, '$.teams.away') AS other, hg AS gf, ag AS ga
  FROM fixture WHERE json_extract_string(item, '$.fixture.status.short') = 'FT'
  UNION ALL
  SELECT fixture_id, false, json_extract(item, '$.teams.away'), json_extract(item, '$.teams.home'), ag, hg
  FROM fixture WHERE json_extract_string(item, '$.fixture.status.short') = 'FT'),
latest_stats AS (
  SELECT path, landed_at, regexp_extract(path, '/stats_([^/]*)\\.json$', 1) AS file_id
  FROM opened WHERE kind = 'stats' AND reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY landed_at DESC, path DESC) = 1),
own_stats AS (
  SELECT l.file_id, CAST(json_extract(i.item, '$.team.id') AS BIGINT) AS team_id, i.item
  FROM items i JOIN latest_stats l ON l.path = i.path AND l.landed_at = i.landed_at
  QUALIFY row_number() OVER (PARTITION BY l.file_id, CAST(json_extract(i.item, '$.team.id') AS BIGINT)
                             ORDER BY i.pos) = 1)
SELECT s.fixture_id, s.is_home, CAST(json_extract(own, '$.id') AS BIGINT) AS team_id,
       json_extract_string(own, '$.name') AS team, json_extract_string(other, '$.name') AS opponent,
       gf AS goals_for, ga AS goals_against,
       CASE WHEN gf > ga THEN 'win' WHEN gf < ga THEN 'loss' ELSE 'draw' END AS result,
       """ + ",\n       ".join(_statistic_sql(c, *spec) for c, spec in envelopes.SIDE_STATISTICS.items()) + """
FROM side s LEFT JOIN own_stats o
  ON o.file_id = CAST(s.fixture_id AS VARCHAR) AND o.team_id = CAST(json_extract(own, '$.id') AS BIGINT)
"""


def detail_worklist(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and events payloads due per finished fixture, and whether they landed."""
    return envelopes.detail_worklist(_payloads(spark, root))


DETAIL_WORKLIST_SQL = """
WITH ok AS (
  SELECT * FROM raw_payloads
  WHERE kind = 'fixtures' AND json_valid(body)
    AND (json_extract(body, '$.errors') IS NULL
         OR json_type(json_extract(body, '$.errors')) = 'NULL'
         OR CAST(json_extract(body, '$.errors') AS VARCHAR) IN ('{}', '[]'))
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY landed_at DESC) = 1),
items AS (
  SELECT o.pull_date, json_extract(o.body, '$.response[' || CAST(i.k - 1 AS VARCHAR) || ']') AS item
  FROM (SELECT *, CASE WHEN json_type(json_extract(body, '$.response')) = 'ARRAY'
                       THEN CAST(json_array_length(json_extract(body, '$.response')) AS BIGINT) ELSE 0 END AS n
        FROM ok) o,
       LATERAL (SELECT unnest(range(1, o.n + 1)) AS k) i),
done AS (
  SELECT DISTINCT pull_date, CAST(json_extract(item, '$.fixture.id') AS BIGINT) AS fixture_id
  FROM items WHERE json_extract_string(item, '$.fixture.status.short') = 'FT'),
due AS (
  SELECT d.pull_date, d.fixture_id, k.kind,
         'raw/' || strftime(d.pull_date, '%Y-%m-%d') || '/' || k.kind || '_'
           || CAST(d.fixture_id AS VARCHAR) || '.json' AS path
  FROM done d, (VALUES ('stats'), ('events')) k(kind))
SELECT pull_date, fixture_id, kind, path,
       path IN (SELECT path FROM raw_payloads) AS landed
FROM due
"""


def json_structure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Field paths, JSON types, occurrences and longest arrays of every landed body."""
    return envelopes.json_structure_profile(_payloads(spark, root))
