"""Lazily derived tables of one raw data set.

``FootballTables`` turns the raw inputs into the bronze, silver and gold
DataFrames on first use.  Most tables stay lazy: a query gets one Spark plan
from the raw scans to its result, and Catalyst prunes every column it does
not use.  The silver match, qualifier and team-statistics tables and the two
standings tables are read by many later tables, several times within one
plan; they are written once to the reliable checkpoint folder on first use,
so the raw events are scanned once per session and lineage stays short.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import bronze, gold, silver
from touchline.operators.common import alias_lookup, materialize
from touchline.session import use_utc, workspace
from touchline.sources.raw import RawTables


def _file_state(spark: SparkSession, root: str) -> tuple:
    """Changes whenever a Parquet file below ``root`` does; reads no contents."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(root))
    return tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length")
                                               .cast("decimal(38,0)"))).first())


class FootballTables:
    """Bronze, silver and gold tables derived from one set of raw inputs."""

    #: One instance per (session, raw folder), with the state of the folder's
    #: files that it was built from.
    _shared: dict[tuple[str, str], tuple[tuple, "FootballTables"]] = {}

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> "FootballTables":
        """The derived tables of the raw Parquet folder ``root``.

        The instance (and the plans it has built) is reused for later calls in
        the same session, until a file is added, removed or changed.
        """
        use_utc(spark)
        key = (spark.sparkContext.applicationId, root.rstrip("/"))
        state = _file_state(spark, root)
        if cls._shared.get(key, (None,))[0] != state:
            cls._shared[key] = state, cls(RawTables.from_parquet(spark, root))
        return cls._shared[key][1]

    # --- lookups -------------------------------------------------------------
    @cached_property
    def team_names(self) -> DataFrame:
        return alias_lookup(self.raw.name_aliases, "team")

    @cached_property
    def stage_names(self) -> DataFrame:
        return alias_lookup(self.raw.name_aliases, "stage")

    @cached_property
    def body_part_names(self) -> DataFrame:
        return alias_lookup(self.raw.name_aliases, "body_part")

    @cached_property
    def play_type_names(self) -> DataFrame:
        return alias_lookup(self.raw.name_aliases, "play_type")

    # --- bronze --------------------------------------------------------------
    @cached_property
    def event_matches(self) -> DataFrame:
        return bronze.conform_event_matches(self.raw.feed_matches)

    @cached_property
    def bronze_matches(self) -> DataFrame:
        """Event-feed matches with their landing time (kept for silver)."""
        return bronze.conform_event_matches(self.raw.feed_matches, keep_landed_at=True)

    @cached_property
    def event_shots(self) -> DataFrame:
        return bronze.event_shots(self.raw.match_events, self.raw.feed_matches)

    @cached_property
    def event_team_stats(self) -> DataFrame:
        return bronze.event_team_stats(self.raw.match_events, self.raw.feed_matches)

    @cached_property
    def csv_matches(self) -> DataFrame:
        return bronze.conform_csv_matches(self.raw.csv_results)

    @cached_property
    def csv_team_stats(self) -> DataFrame:
        return bronze.csv_team_stats(self.raw.csv_results)

    @cached_property
    def fixture_matches(self) -> DataFrame:
        return bronze.conform_fixture_matches(self.raw.api_fixtures, self.raw.feed_manifest)

    @cached_property
    def fixture_team_stats(self) -> DataFrame:
        return bronze.fixture_team_stats(self.raw.api_fixtures)

    @cached_property
    def bronze_qualifiers(self) -> DataFrame:
        return bronze.bronze_qualifiers(
            self.raw.csv_results, self.raw.api_fixtures, self.raw.feed_manifest)

    @cached_property
    def bronze_team_stats(self) -> DataFrame:
        return bronze.bronze_team_stats(
            self.raw.match_events, self.raw.feed_matches, self.raw.csv_results,
            self.raw.api_fixtures)

    # --- silver --------------------------------------------------------------
    @cached_property
    def silver_matches(self) -> DataFrame:
        return materialize(silver.silver_matches(self.bronze_matches, self.team_names,
                                                 self.stage_names))

    @cached_property
    def silver_shots(self) -> DataFrame:
        return silver.silver_shots(self.event_shots, self.team_names, self.stage_names,
                                   self.body_part_names, self.play_type_names)

    @cached_property
    def silver_team_stats(self) -> DataFrame:
        return materialize(silver.silver_team_stats(self.bronze_team_stats, self.team_names,
                                                    self.stage_names))

    @cached_property
    def silver_qualifiers(self) -> DataFrame:
        return materialize(silver.silver_qualifiers(self.bronze_qualifiers, self.team_names))

    # --- gold ----------------------------------------------------------------
    @cached_property
    def teams(self) -> DataFrame:
        return silver.distinct_teams(self.silver_matches, self.silver_qualifiers)

    @cached_property
    def team_dimension(self) -> DataFrame:
        return gold.team_dimension(self.teams, self.raw.team_regions)

    @cached_property
    def match_facts(self) -> DataFrame:
        return gold.match_facts(self.silver_matches, self.silver_team_stats)

    @cached_property
    def tournament_standings(self) -> DataFrame:
        return materialize(gold.tournament_standings(self.silver_team_stats))

    @cached_property
    def qualifier_standings(self) -> DataFrame:
        return materialize(gold.qualifier_standings(self.silver_qualifiers,
                                                    self.silver_team_stats))

    @cached_property
    def furthest_stage(self) -> DataFrame:
        return gold.furthest_stage(self.teams, self.silver_matches)

    @cached_property
    def shot_features(self) -> DataFrame:
        return gold.shot_features(self.silver_shots)

    @cached_property
    def tournament_match_features(self) -> DataFrame:
        return gold.tournament_match_features(
            self.silver_matches, self.tournament_standings, self.qualifier_standings)

    @cached_property
    def qualifier_match_features(self) -> DataFrame:
        return gold.qualifier_match_features(self.silver_qualifiers, self.qualifier_standings)

    @cached_property
    def outcome_training_set(self) -> DataFrame:
        return gold.outcome_training_set(self.tournament_match_features,
                                         self.qualifier_match_features)


def dataset_workspace(spark: SparkSession, root: str, *parts: str) -> str:
    """A workspace folder private to one raw data set (keyed by its path)."""
    key = hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return workspace(spark, f"data-{key}", *parts)
