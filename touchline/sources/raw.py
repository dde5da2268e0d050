"""Raw provider inputs: declared schemas and readers.

The raw layer arrives either as provider files (JSON arrays, a headed CSV,
API envelopes) or as Parquet tables holding the same records.  Both paths
read with an explicit schema, never by inference, so a late-arriving file
cannot change a column's type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_struct() -> T.StructType:
    return T.StructType([T.StructField("name", T.StringType())])


def _id_name(id_field: str = "id", name_field: str = "name") -> T.StructType:
    return T.StructType([T.StructField(id_field, T.LongType()),
                         T.StructField(name_field, T.StringType())])


FEED_MATCHES = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("match_date", T.StringType()),
    T.StructField("kick_off", T.StringType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("home_team", _id_name("home_team_id", "home_team_name")),
    T.StructField("away_team", _id_name("away_team_id", "away_team_name")),
    T.StructField("competition_stage", _name_struct()),
    T.StructField("stadium", _name_struct()),
    T.StructField("landed_at", T.TimestampType()),
])

MATCH_EVENTS = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("event_index", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("second", T.IntegerType()),
    T.StructField("type", _name_struct()),
    T.StructField("team", _id_name()),
    T.StructField("player", _id_name()),
    T.StructField("location", T.ArrayType(T.DoubleType())),
    T.StructField("under_pressure", T.BooleanType()),
    T.StructField("shot", T.StructType([
        T.StructField("xg", T.DoubleType()),
        T.StructField("body_part", _name_struct()),
        T.StructField("type", _name_struct()),
        T.StructField("technique", _name_struct()),
        T.StructField("outcome", _name_struct()),
    ])),
    T.StructField("pass", T.StructType([
        T.StructField("length", T.DoubleType()),
        T.StructField("outcome", _name_struct()),
    ])),
    T.StructField("duel", T.StructType([
        T.StructField("type", _name_struct()),
        T.StructField("outcome", _name_struct()),
    ])),
])

#: Per-side statistic columns of the results CSV (each prefixed home_ / away_).
CSV_SIDE_STATS = [
    "passes_total", "passes_successful", "passes_pct", "shots_total",
    "shots_on_target", "duels_won", "possession_pct", "corners",
    "yellow_cards", "red_cards", "fouls_committed",
]

#: Columns of the results CSV, in file order; every cell is text.
CSV_COLUMNS = (
    ["match_id", "league_division", "season", "date", "round", "home_team",
     "away_team", "home_goals", "away_goals", "result", "stadium"]
    + [f"home_{c}" for c in CSV_SIDE_STATS]
    + [f"away_{c}" for c in CSV_SIDE_STATS]
)

CSV_RESULTS = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS])

_SIDE = T.StructType([T.StructField("id", T.LongType()),
                      T.StructField("name", T.StringType()),
                      T.StructField("winner", T.BooleanType())])

FIXTURE_ITEM = T.StructType([
    T.StructField("fixture", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("referee", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("venue", T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("city", T.StringType()),
        ])),
        T.StructField("status", T.StructType([
            T.StructField("long", T.StringType()),
            T.StructField("short", T.StringType()),
            T.StructField("elapsed", T.IntegerType()),
        ])),
    ])),
    T.StructField("league", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round", T.StringType()),
    ])),
    T.StructField("teams", T.StructType([T.StructField("home", _SIDE),
                                         T.StructField("away", _SIDE)])),
    T.StructField("goals", T.StructType([T.StructField("home", T.IntegerType()),
                                         T.StructField("away", T.IntegerType())])),
    T.StructField("statistics", T.ArrayType(T.StringType())),
])

API_FIXTURES = T.StructType([T.StructField("file_name", T.StringType())]
                            + list(FIXTURE_ITEM.fields))

RAW_PAYLOADS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("pull_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fixture_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

NAME_ALIASES = T.StructType([
    T.StructField("domain", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

TEAM_REGIONS = T.StructType([
    T.StructField("team", T.StringType()),
    T.StructField("region", T.StringType()),
])

FEED_MANIFEST = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("confederation", T.StringType()),
    T.StructField("league_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
])

#: Raw table name -> declared schema.
RAW_SCHEMAS = {
    "feed_matches": FEED_MATCHES,
    "match_events": MATCH_EVENTS,
    "csv_results": CSV_RESULTS,
    "api_fixtures": API_FIXTURES,
    "raw_payloads": RAW_PAYLOADS,
    "name_aliases": NAME_ALIASES,
    "team_regions": TEAM_REGIONS,
    "feed_manifest": FEED_MANIFEST,
}


def read_raw_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table stored as Parquet under ``root``, read with its schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The eight raw inputs of the pipeline, as lazy DataFrames."""

    feed_matches: DataFrame
    match_events: DataFrame
    csv_results: DataFrame
    api_fixtures: DataFrame
    raw_payloads: DataFrame
    name_aliases: DataFrame
    team_regions: DataFrame
    feed_manifest: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(**{name: read_raw_table(spark, root, name) for name in RAW_SCHEMAS})

    @classmethod
    def from_files(cls, spark: SparkSession, lookups: str, matches: str | list[str],
                   events: str, results: str, fixtures: str | list[str]) -> "RawTables":
        """The providers' own files, read in place.

        ``matches`` and ``fixtures`` are paths or globs of JSON arrays,
        ``events`` the folder with one file per match, ``results`` the CSV.
        ``lookups`` holds the landed API responses and the lookup tables
        (aliases, regions, manifest) as Parquet.
        """
        tables = {name: read_raw_table(spark, lookups, name) for name in
                  ("raw_payloads", "name_aliases", "team_regions", "feed_manifest")}
        return cls(feed_matches=read_match_json(spark, matches),
                   match_events=read_event_json(spark, events),
                   csv_results=read_results_csv(spark, results),
                   api_fixtures=read_fixture_json(spark, fixtures), **tables)


# --- provider files -----------------------------------------------------------

#: The event files' own name for the expected goals of a shot.
EVENT_FILE_XG = "statsbomb_xg"
#: Stands for an empty cell without quotes while a CSV is read; no text equals it.
NO_CELL = "\x00"


def present_paths(spark: SparkSession, paths: str | list[str]) -> list[str]:
    """Those of ``paths`` that exist; a glob does when it matches a file."""
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        try:
            spark.read.text(path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
        else:
            found.append(path)
    return found


def file_names(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``file_name`` of every file at ``paths`` (globs allowed); no file is read."""
    found = present_paths(spark, paths)
    if not found:
        return spark.createDataFrame([], "file_name string")
    files = spark.read.format("binaryFile").load(found)
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("file_name")).distinct()


def read_match_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Event-feed ``matches_<year>.json`` arrays, one row per match record.

    The file name is kept, since the edition year belongs to the file.  Records
    without a landing time get that of their file.  Paths that do not exist are
    skipped.
    """
    found = present_paths(spark, paths)
    if not found:
        return spark.createDataFrame([], FEED_MATCHES)
    schema = T.StructType([f for f in FEED_MATCHES.fields if f.name != "file_name"])
    df = (spark.read.schema(schema).option("multiLine", True).json(found)
          .withColumn("file_name", F.col("_metadata.file_name"))
          .withColumn("landed_at", F.coalesce("landed_at", F.col("_metadata.file_modification_time"))))
    return df.select(*FEED_MATCHES.fieldNames())


def read_event_json(spark: SparkSession, events_dir: str) -> DataFrame:
    """``events/<match_id>.json`` arrays in one scan; the id comes from the file name.

    ``event_index`` is the 1-based position in the file: each file is read as
    one text value, parsed once and exploded with its position.  Files may be
    compressed (``<match_id>.json.gz``).  A folder without event files gives an
    empty table.
    """
    files = events_dir.rstrip("/") + "/*.{json,json.gz}"
    if not present_paths(spark, files):
        return spark.createDataFrame([], MATCH_EVENTS)
    shot = MATCH_EVENTS["shot"].dataType
    file_shot = T.StructType([T.StructField(EVENT_FILE_XG if f.name == "xg" else f.name, f.dataType)
                              for f in shot.fields])
    element = T.StructType([T.StructField(f.name, file_shot if f.name == "shot" else f.dataType)
                            for f in MATCH_EVENTS.fields if f.name not in ("match_id", "event_index")])
    text = (spark.read.option("wholetext", True).text(files)
            .select(F.col("value"), F.col("_metadata.file_name").alias("file_name")))
    parsed = text.select(
        F.regexp_extract("file_name", r"^(\d+)\.json(\.gz)?$", 1).try_cast("bigint").alias("match_id"),
        F.posexplode(F.from_json("value", T.ArrayType(element))).alias("pos", "event"))
    return parsed.select(
        "match_id", (F.col("pos") + 1).cast("int").alias("event_index"), "event.*"
    ).withColumn("shot", F.col("shot").cast(shot)).select(*MATCH_EVENTS.fieldNames())


def read_results_csv(spark: SparkSession, path: str) -> DataFrame:
    """The headed results CSV with every cell as text, just as it was written.

    Quoted cells may hold quotes (doubled) and line breaks; an empty quoted cell
    is an empty text, a cell without anything is null.  A record may span lines,
    so each file is read by one task: split a very large export into several
    files of one folder.  Columns the file lacks (statistics, ``round``, ``stadium``) are added as
    nulls; a missing file gives an empty table with the full schema.
    """
    if not present_paths(spark, path):
        return spark.createDataFrame([], CSV_RESULTS)
    df = (spark.read.option("header", True).option("inferSchema", False)
          .option("multiLine", True).option("escape", '"').option("nullValue", NO_CELL).csv(path))
    present = set(df.columns)
    return df.select(*[
        (F.col(c).cast("string") if c in present else F.lit(None).cast("string")).alias(c)
        for c in CSV_COLUMNS])


def read_fixture_json(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Confederation fixture files (JSON arrays) with their file name; missing paths are skipped."""
    found = present_paths(spark, paths)
    if not found:
        return spark.createDataFrame([], API_FIXTURES)
    df = (spark.read.schema(FIXTURE_ITEM).option("multiLine", True).json(found)
          .withColumn("file_name", F.col("_metadata.file_name")))
    return df.select(*API_FIXTURES.fieldNames())
