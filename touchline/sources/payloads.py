"""Daily API responses: open envelopes, land them, profile their structure.

A landed response is one JSON envelope ``{get, parameters, errors, results,
response: [...]}`` per file.  Bodies are parsed once into Spark's VARIANT
type, which keeps JSON of any shape without a declared schema; malformed
bodies parse to null instead of failing the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.core import invert_result, null_of, score_result
from touchline.operators.common import desc, keep_first, materialize, two_sides

#: Deepest level visited by the structure profile (the root is level 0).
PROFILE_DEPTH = 3


def _errors_ok(v: Column) -> Column:
    """True when the envelope's errors member is absent, null, {} or []."""
    errors = F.try_variant_get(v, "$.errors", "variant")
    text = F.to_json(errors)
    return errors.isNull() | F.is_variant_null(errors) | text.isin("{}", "[]")


def open_envelopes(payloads: DataFrame) -> DataFrame:
    """Each landed row with its parsed body and a rejection reason (null if accepted)."""
    parsed = payloads.withColumn("_v", F.try_parse_json("body"))
    reason = (F.when(F.col("_v").isNull(), F.lit("invalid_json"))
              .when(~_errors_ok(F.col("_v")), F.lit("errors"))
              .otherwise(null_of("string")))
    return parsed.withColumn("reject_reason", reason)


def response_items(opened: DataFrame) -> DataFrame:
    """Accepted envelopes exploded to one row per response item (``pos``, ``item_v``)."""
    accepted = opened.filter(F.col("reject_reason").isNull())
    items = F.try_variant_get(F.col("_v"), "$.response", "array<variant>")
    return accepted.select("*", F.posexplode(items).alias("pos", "item_v")).withColumn(
        "pos", F.col("pos").cast("bigint"))


def unwrap_envelopes(payloads: DataFrame) -> DataFrame:
    """One row per response item of accepted envelopes; one row per rejected envelope.

    Rejected rows carry the reason ('invalid_json' or 'errors') and null
    position and item.  Every landed row counts, reruns included.
    """
    opened = open_envelopes(payloads)
    items = response_items(opened).select(
        "path", "landed_at", "kind", "pos", F.to_json("item_v").alias("item"),
        null_of("string").alias("reject_reason"))
    rejected = opened.filter(F.col("reject_reason").isNotNull()).select(
        "path", "landed_at", "kind", null_of("bigint").alias("pos"),
        null_of("string").alias("item"), "reject_reason")
    return items.unionByName(rejected)


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Rejected responses as they landed, with their reason and when they were made good.

    ``replaced_at`` is the next time at which an accepted response landed under
    the same path.  It is found over the landing times alone, so bodies are not
    sorted.
    """
    opened = open_envelopes(payloads)
    accepted = F.when(F.col("reject_reason").isNull(), F.col("landed_at"))
    later = (Window.partitionBy("path").orderBy(F.unix_micros("landed_at").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    times = (opened.groupBy("path", "landed_at").agg(F.min(accepted).alias("accepted_at"))
             .withColumn("replaced_at", F.min("accepted_at").over(later))
             .filter(F.col("replaced_at").isNotNull()).drop("accepted_at"))
    return (opened.filter(F.col("reject_reason").isNotNull())
            .join(times, ["path", "landed_at"], "left")
            .select("path", "landed_at", "pull_date", "kind", "reject_reason", "body", "replaced_at"))


def latest_per_path(payloads: DataFrame) -> DataFrame:
    """The latest landed row of every path (a rerun of a day replaces the file)."""
    return keep_first(payloads, ["path"], [*desc(F.unix_micros("landed_at"))])


def land_raw_payloads(payloads: DataFrame, table_path: str) -> DataFrame:
    """Store the latest copy of each file, partitioned by pull date and kind.

    The partitions that ``payloads`` touches are merged with what they hold
    and written anew (dynamic partition overwrite): a file landed again
    replaces its earlier copy, and all other files stay.  Returns the stored
    table.
    """
    spark = payloads.sparkSession
    columns = ["path", "pull_date", "kind", "landed_at", "body"]
    latest = payloads.select(*columns)
    try:
        held = spark.read.parquet(table_path).select(*columns)
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    else:
        touched = latest.select("pull_date", "kind").distinct()
        latest = latest.unionByName(held.join(touched, ["pull_date", "kind"], "left_semi"))
        # The merged rows must not depend on the files that the write replaces.
        latest = materialize(latest)
    latest = latest_per_path(latest).select(*columns)
    (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pull_date", "kind").parquet(table_path))
    schema = T.StructType([
        T.StructField("path", T.StringType()), T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()), T.StructField("pull_date", T.DateType()),
        T.StructField("kind", T.StringType())])
    stored = spark.read.schema(schema).parquet(table_path)
    return stored.select("path", "pull_date", "kind", "landed_at", "body")


def fixture_item_fields(item: Column) -> list[Column]:
    """Typed fields of a fixture item held as VARIANT."""
    def get(path: str, type_name: str) -> Column:
        return F.try_variant_get(item, path, type_name)

    return [
        get("$.fixture.id", "bigint").alias("fixture_id"),
        get("$.fixture.status.short", "string").alias("status_short"),
        get("$.teams.home.name", "string").alias("home_team"),
        get("$.teams.away.name", "string").alias("away_team"),
        get("$.goals.home", "bigint").alias("home_goals"),
        get("$.goals.away", "bigint").alias("away_goals"),
    ]


def _latest_fixture_items(payloads: DataFrame) -> DataFrame:
    items = response_items(open_envelopes(payloads.filter(F.col("kind") == "fixtures")))
    rows = items.select(
        "path", "landed_at", "pos", *fixture_item_fields(F.col("item_v")),
        *[F.try_variant_get("item_v", f"$.teams.{side}.id", "bigint").alias(f"{side}_team_id")
          for side in ("home", "away")])
    rows = rows.filter(F.col("fixture_id").isNotNull())
    return rows.groupBy("fixture_id").agg(F.max_by(
        F.struct(*[F.col(c) for c in rows.columns]),
        F.struct("landed_at", "path", "pos")).alias("_row")).select("_row.*")


def latest_fixture_state(payloads: DataFrame) -> DataFrame:
    """One current row per fixture id from the daily fixture pulls.

    The item from the latest landed pull wins (ties: larger path, then later
    position), so status and score updates replace older ones.
    """
    return _latest_fixture_items(payloads).select("fixture_id", "status_short", "home_team", "away_team",
                         "home_goals", "away_goals", "path", "landed_at")


#: Column -> (name in the statistics response, whether it is a whole number).
SIDE_STATISTICS = {
    "passes": ("Total passes", True),
    "pass_accuracy": ("Passes %", False),
    "shots": ("Total Shots", True),
    "shots_on_target": ("Shots on Goal", True),
    "possession": ("Ball Possession", False),
    "corners": ("Corner Kicks", True),
    "fouls": ("Fouls", True),
}
#: A number, with or without a percent sign.
STATISTIC_VALUE = r"^\s*([+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*%?\s*$"


def _statistic(entries: Column, name: str, whole: bool) -> Column:
    entry = F.get(F.filter(entries, lambda e: F.try_variant_get(e, "$.type", "string") == name), F.lit(0))
    text = F.try_variant_get(entry, "$.value", "string")
    number = F.regexp_extract(text, STATISTIC_VALUE, 1).try_cast("double")
    return number.cast("bigint") if whole else number


def _latest_details(payloads: DataFrame, kind: str) -> DataFrame:
    """(file_id, _v): the latest accepted ``<kind>_<fixture id>.json`` of each fixture."""
    opened = open_envelopes(payloads.filter(F.col("kind") == kind)).filter(F.col("reject_reason").isNull())
    return (opened.select(F.regexp_extract("path", rf"/{kind}_([^/]*)\.json$", 1).alias("file_id"), "path", "landed_at", "_v")
            .groupBy("file_id").agg(F.max_by("_v", F.struct("landed_at", "path")).alias("_v")))


def daily_incidents(payloads: DataFrame, done_status: str = "FT") -> DataFrame:
    """One row per goal, card, substitution or other incident of every finished fixture.

    They come from the latest accepted ``events_<fixture id>.json``, so a later
    pull replaces all of a fixture's incidents, and a rejected one none.
    """
    fixtures = _latest_fixture_items(payloads).filter(F.col("status_short") == done_status)
    joined = fixtures.select("fixture_id", "home_team_id", "away_team_id").join(
        _latest_details(payloads, "events"), F.col("fixture_id").cast("string") == F.col("file_id"))
    items = joined.select("fixture_id", "home_team_id", "away_team_id",
                          F.posexplode(F.try_variant_get("_v", "$.response", "array<variant>")).alias("pos", "item"))

    def get(path: str, type_name: str) -> Column:
        return F.try_variant_get("item", path, type_name)

    team = get("$.team.id", "bigint")
    is_home = F.when(team == F.col("home_team_id"), True).when(team == F.col("away_team_id"), False)
    return items.select(
        "fixture_id", F.col("pos").cast("bigint").alias("pos"), get("$.time.elapsed", "bigint").alias("minute"),
        get("$.time.extra", "bigint").alias("extra"), team.alias("team_id"), is_home.alias("is_home"),
        get("$.player.name", "string").alias("player"), get("$.type", "string").alias("type"),
        get("$.detail", "string").alias("detail"))


def daily_team_stats(payloads: DataFrame, done_status: str = "FT") -> DataFrame:
    """Two rows (home, away) per finished fixture, with the figures of its statistics file.

    The fixture list gives teams and score; the rest comes from the latest
    accepted ``stats_<fixture id>.json``.  Figures that were not reported, or
    are no number, stay null.
    """
    fixtures = _latest_fixture_items(payloads).filter(F.col("status_short") == done_status)
    joined = fixtures.join(_latest_details(payloads, "stats"), F.col("fixture_id").cast("string") == F.col("file_id"), "left")
    home, away = (F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("home_goals", "away_goals"))
    result = score_result(home, away)
    sides = two_sides(
        joined.withColumn("items", F.try_variant_get("_v", "$.response", "array<variant>")),
        ["fixture_id", "items"],
        home={"is_home": F.lit(True), "team_id": F.col("home_team_id"), "team": F.col("home_team"),
              "opponent": F.col("away_team"), "goals_for": home, "goals_against": away,
              "result": result},
        away={"is_home": F.lit(False), "team_id": F.col("away_team_id"), "team": F.col("away_team"),
              "opponent": F.col("home_team"), "goals_for": away, "goals_against": home,
              "result": invert_result(result)})
    own = F.get(F.filter("items", lambda i: F.try_variant_get(i, "$.team.id", "bigint")
                         == F.col("team_id")), F.lit(0))
    return (sides.withColumn("entries", F.try_variant_get(own, "$.statistics", "array<variant>"))
            .select("fixture_id", "is_home", "team_id", "team", "opponent", "goals_for",
                    "goals_against", "result",
                    *[_statistic(F.col("entries"), *spec).alias(name)
                      for name, spec in SIDE_STATISTICS.items()]))


def merge_fixture_state(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert: per fixture id keep the row from the latest pull of current and updates."""
    both = updates if current is None else current.unionByName(updates)
    return (both.groupBy("fixture_id").agg(F.max_by(
        F.struct(*[F.col(c) for c in both.columns]),
        F.struct("landed_at", "path")).alias("_row")).select("_row.*"))


def detail_worklist(payloads: DataFrame, done_status: str = "FT") -> DataFrame:
    """Statistics and events payloads due for each finished fixture, and whether they landed.

    Of each path the latest accepted pull counts, so a pull that was rejected
    later takes no fixture off the list.
    """
    opened = open_envelopes(payloads.filter(F.col("kind") == "fixtures")).filter(F.col("reject_reason").isNull())
    latest = opened.groupBy("path").agg(F.max_by(
        F.struct("pull_date", "reject_reason", "_v"), "landed_at").alias("row")).select("path", "row.*")
    items = response_items(latest).select(
        "pull_date", *fixture_item_fields(F.col("item_v")))
    finished = (items.filter(F.col("status_short") == done_status)
                .select("pull_date", "fixture_id").distinct())
    due = finished.select(
        "pull_date", "fixture_id",
        F.explode(F.array(F.lit("stats"), F.lit("events"))).alias("kind"))
    due = due.withColumn("path", F.concat(
        F.lit("raw/"), F.date_format("pull_date", "yyyy-MM-dd"), F.lit("/"), F.col("kind"),
        F.lit("_"), F.col("fixture_id").cast("string"), F.lit(".json")))
    landed = payloads.select("path").distinct().withColumn("landed", F.lit(True))
    return (due.join(landed, "path", "left")
            .select("pull_date", "fixture_id", "kind", "path",
                    F.coalesce("landed", F.lit(False)).alias("landed")))


def _json_type(v: Column) -> Column:
    schema = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .otherwise(F.lit("number")))


def json_structure_profile(payloads: DataFrame, max_depth: int = PROFILE_DEPTH) -> DataFrame:
    """Field paths, JSON types, occurrences and longest arrays of every landed body.

    Values are visited down to ``max_depth`` (root = 0).  A member's path is
    the member names joined by '.', an array element adds '[]' to its
    array's path, and the root's path is ''.  Each body is parsed once; every
    level is one more narrow generator step in the same stage, so the work
    stays with the tasks that hold the bodies until the final aggregate.
    """
    def node(path: Column, v: Column, depth: Column) -> Column:
        return F.struct(path.alias("path"), v.alias("v"), depth.alias("depth"))

    nodes = (payloads.select("kind", F.try_parse_json("body").alias("v"))
             .filter(F.col("v").isNotNull())
             .select("kind", node(F.lit(""), F.col("v"), F.lit(0)).alias("n")))
    for d in range(max_depth):
        n = F.col("n")
        empty = F.filter(F.array(n), lambda x: F.lit(False))
        members = F.transform(
            F.map_entries(F.try_variant_get(n["v"], "$", "map<string,variant>")),
            lambda e: node(F.when(n["path"] == "", e["key"])
                           .otherwise(F.concat(n["path"], F.lit("."), e["key"])),
                           e["value"], F.lit(d + 1)))
        elements = F.transform(
            F.try_variant_get(n["v"], "$", "array<variant>"),
            lambda x: node(F.concat(n["path"], F.lit("[]")), x, F.lit(d + 1)))
        grown = F.concat(F.array(n), F.coalesce(members, empty), F.coalesce(elements, empty))
        nodes = nodes.select("kind", F.explode(
            F.when(n["depth"] == d, grown).otherwise(F.array(n))).alias("n"))
    v = F.col("n.v")
    typed = nodes.select(
        "kind", F.col("n.path").alias("path"), _json_type(v).alias("json_type"),
        F.array_size(F.try_variant_get(v, "$", "array<variant>")).alias("n_items"))
    return typed.groupBy("kind", "path", "json_type").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.max("n_items").cast("bigint").alias("max_array_length"))
