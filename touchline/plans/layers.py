"""Layer jobs: raw inputs -> bronze -> silver -> gold Parquet tables.

Each job reads only what the previous layer wrote (plus the fixed lookup
tables), replaces its own tables whole and returns one row per table
written.  Writing a layer also cuts the lineage: the next job starts from
files, not from the plan that produced them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators import bronze, gold, silver
from touchline.operators.common import alias_lookup
from touchline.session import use_utc
from touchline.sources.layers import read_layer_table, write_layer_table
from touchline.sources.raw import RawTables, file_names, read_raw_table

#: Bronze table of the landing times, which decide what silver keeps of a match.
MATCH_LANDINGS = "match_landings"
BRONZE_TABLES = ["matches", "qualifiers", "shots", "team_stats"]
SILVER_TABLES = ["matches", "shots", "team_stats", "qualifiers"]
GOLD_TABLES = ["teams", "match_facts", "tournament_standings", "qualifier_standings",
               "shot_features", "match_features"]

REPORT_SCHEMA = T.StructType([T.StructField("table", T.StringType(), False),
                              T.StructField("rows", T.LongType(), False)])


def _report(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, REPORT_SCHEMA)


def _write_tables(tables: list[tuple[str, DataFrame]], out_root: str,
                  layer: str) -> list[tuple[str, int]]:
    """Write independent tables of one layer as concurrent Spark jobs.

    Each table is a separate job; submitting them together from driver
    threads lets the scheduler fill free executor slots with the stages of
    one table while another is still running.  Counts keep the given order.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = [(name, pool.submit(write_layer_table, df, out_root, layer, name))
                   for name, df in tables]
        return [(name, f.result()) for name, f in futures]


def build_bronze(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Raw match, event, CSV and fixture inputs -> four typed bronze tables."""
    return write_bronze(RawTables.from_parquet(spark, raw_root), out_root)


def write_bronze(raw: RawTables, out_root: str) -> DataFrame:
    """The bronze job for inputs from anywhere, such as ``RawTables.from_files``."""
    spark = raw.feed_matches.sparkSession
    use_utc(spark)
    tables = {
        "matches": bronze.conform_event_matches(raw.feed_matches),
        "qualifiers": bronze.bronze_qualifiers(raw.csv_results, raw.api_fixtures,
                                               raw.feed_manifest),
        "shots": bronze.event_shots(raw.match_events, raw.feed_matches),
        "team_stats": bronze.bronze_team_stats(raw.match_events, raw.feed_matches,
                                               raw.csv_results, raw.api_fixtures),
    }
    landings = (MATCH_LANDINGS, bronze.match_landings(raw.feed_matches))
    counts = _write_tables([*((name, tables[name]) for name in BRONZE_TABLES), landings], out_root, "bronze")
    return _report(spark, counts[:-1])


def load_provider_files(spark: SparkSession, folder: str, lookups: str, out_root: str) -> DataFrame:
    """The providers' own files -> bronze tables, with what each source and year brought.

    ``folder`` holds ``matches_<year>.json``, ``events/<match id>.json``,
    ``results.csv`` and ``fixtures/<code>.json``; ``lookups`` the lookup tables as
    Parquet.  Files may be missing: those that the manifest expects are listed in
    the bronze table ``missing_files``.
    """
    places = {"event_feed": f"{folder}/matches_*.json", "results_csv": f"{folder}/results.csv",
              "fixture_feed": f"{folder}/fixtures/*.json"}
    raw = RawTables.from_files(spark, lookups, places["event_feed"], f"{folder}/events",
                               places["results_csv"], places["fixture_feed"])
    write_bronze(raw, out_root)
    expected = raw.feed_manifest.select("file_name", "source", "season")
    write_layer_table(expected.join(file_names(spark, list(places.values())), "file_name", "left_anti"),
                      out_root, "bronze", "missing_files")

    def summary(table: str, goals: list[str], xg: Column) -> DataFrame:
        rows = read_layer_table(spark, out_root, "bronze", table)
        scored = sum((F.coalesce(F.col(g), F.lit(0)) for g in goals), F.lit(0))
        return rows.groupBy("source", "year").agg(
            F.count("*").alias("rows"), F.sum(scored).cast("bigint").alias("goals"), F.sum(xg).alias("xg")).select(
            F.lit(table).alias("table"), "source", "year", "rows", "goals", "xg")

    none = F.lit(None).cast("double")
    return (summary("matches", ["home_goals", "away_goals"], none)
            .unionByName(summary("qualifiers", ["home_goals", "away_goals"], none))
            .unionByName(summary("shots", ["is_goal"], F.coalesce("provider_xg", F.lit(0.0))))
            .unionByName(summary("team_stats", ["goals_for"], none)))


def build_silver(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Bronze tables -> four cleaned, deduplicated, name-normalised silver tables."""
    use_utc(spark)
    aliases = read_raw_table(spark, raw_root, "name_aliases")
    names = {d: alias_lookup(aliases, d) for d in ("team", "stage", "body_part", "play_type")}

    def b(name: str) -> DataFrame:
        return read_layer_table(spark, out_root, "bronze", name)

    tables = {
        "matches": silver.silver_matches(bronze.with_landing_time(b("matches"), b(MATCH_LANDINGS)), names["team"], names["stage"]),
        "shots": silver.silver_shots(b("shots"), names["team"], names["stage"],
                                     names["body_part"], names["play_type"]),
        "team_stats": silver.silver_team_stats(b("team_stats"), names["team"], names["stage"]),
        "qualifiers": silver.silver_qualifiers(b("qualifiers"), names["team"]),
    }
    counts = _write_tables([(name, tables[name]) for name in SILVER_TABLES], out_root, "silver")
    return _report(spark, counts)


def build_gold(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Silver tables -> team dimension, match facts, standings and feature tables."""
    use_utc(spark)

    def s(name: str) -> DataFrame:
        return read_layer_table(spark, out_root, "silver", name)

    matches, qualifiers, stats, shots = s("matches"), s("qualifiers"), s("team_stats"), s("shots")
    teams = silver.distinct_teams(matches, qualifiers)
    regions = read_raw_table(spark, raw_root, "team_regions")
    # Standings feed the match features, so they are written first and the
    # features are built from the written tables.
    counts = _write_tables([
        ("teams", gold.team_dimension(teams, regions)),
        ("match_facts", gold.match_facts(matches, stats)),
        ("tournament_standings", gold.tournament_standings(stats)),
        ("qualifier_standings", gold.qualifier_standings(qualifiers, stats)),
        ("shot_features", gold.shot_features(shots)),
    ], out_root, "gold")
    features = gold.tournament_match_features(
        matches, read_layer_table(spark, out_root, "gold", "tournament_standings"),
        read_layer_table(spark, out_root, "gold", "qualifier_standings"))
    counts.append(("match_features", write_layer_table(features, out_root, "gold",
                                                       "match_features")))
    return _report(spark, counts)


def refresh_gold_from_raw(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Run bronze, silver and gold in order; a failing layer stops the later ones."""
    reports = []
    for layer, job in (("bronze", build_bronze), ("silver", build_silver), ("gold", build_gold)):
        rows = job(spark, raw_root, out_root).collect()
        reports.extend((layer, r["table"], r["rows"]) for r in rows)
    schema = T.StructType([T.StructField("layer", T.StringType(), False)] + REPORT_SCHEMA.fields)
    return spark.createDataFrame(reports, schema)
