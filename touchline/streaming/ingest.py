"""Streaming ingest of files as they land.

Two jobs, both Structured Streaming queries over a landing folder of Parquet
files and both restartable from their checkpoint:

* ``start_fixture_ingest``: each landed daily API response of kind
  'fixtures' is opened once; the finished matches among its items are
  appended to a qualifier matches table.  The query is stateless (a file is
  processed once because the file source records which files each batch
  read), so its cost per trigger is the size of the new files only.
* ``start_event_ingest``: landed event rows are cut to shots and appended to a
  table of shot events.  Each batch is compared with the stored shots of the
  same range of matches, so an id seen again in any later file adds nothing and
  no state grows with the table.  ``ingested_shots`` reads the table as bronze
  shots with the match context known by then, so shots that land before their
  match are kept and appear with it.

Rows are appended exactly once across restarts and retried batches: by the
commit log of the Parquet file sink for fixtures, and for shots by a folder per
batch, which a retry replaces.  The same column logic as the batch
operators (``bronze.fixture_match_columns``, ``bronze.shots_with_context``)
builds the rows, so streamed and batch results agree.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.operators import bronze
from touchline.operators.common import checked_broadcast, materialize
from touchline.sources import payloads
from touchline.sources.raw import MATCH_EVENTS, RAW_PAYLOADS, present_paths

#: Columns of the qualifier matches table written by the fixture ingest.
FIXTURE_INGEST_COLUMNS = ["path", "landed_at", "pos", "match_id", "source", "competition",
                          "year", "match_date", "home_team", "away_team", "home_team_id",
                          "away_team_id", "home_goals", "away_goals", "home_result", "stage",
                          "stadium"]

#: Files read per trigger; keeps a backlog after downtime from becoming one huge batch.
MAX_FILES_PER_TRIGGER = 1_000


def _variant_field(item: Column):
    def get(path: str, type_name: str) -> Column:
        return F.try_variant_get(item, f"$.{path}", type_name)
    return get


def finished_fixture_rows(landed: DataFrame, done_statuses=bronze.FINISHED_STATUSES) -> DataFrame:
    """Finished matches of accepted daily fixture responses, one row per item.

    Works on a batch or a streaming DataFrame of raw_payloads rows: every
    step is a per-row parse, explode or filter.  Rows keep their landing
    path, time and position in the response.
    """
    fixtures = landed.filter(F.col("kind") == "fixtures")
    items = payloads.response_items(payloads.open_envelopes(fixtures))
    status = F.try_variant_get(F.col("item_v"), "$.fixture.status.short", "string")
    done = items.filter(status.isin(*done_statuses))
    return done.select("path", "landed_at", "pos",
                       *bronze.fixture_match_columns(_variant_field(F.col("item_v"))))


def _file_stream(spark: SparkSession, landing_dir: str, schema) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
            .parquet(landing_dir))


def _start(writer: DataStreamWriter, checkpoint_dir: str, name: str, available_now: bool) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint_dir).queryName(name)
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime="1 minute")).start()


def start_fixture_ingest(spark: SparkSession, landing_dir: str, target_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append finished matches of newly landed fixture responses to ``target_dir``.

    ``landing_dir`` receives raw_payloads rows as Parquet files.  With
    ``available_now`` the query processes every file not yet recorded in
    ``checkpoint_dir`` and stops; otherwise it polls every minute.  A file
    landed again (a new file, even for the same API path) is a new input
    and is processed again.
    """
    rows = finished_fixture_rows(_file_stream(spark, landing_dir, RAW_PAYLOADS))
    writer = rows.select(*FIXTURE_INGEST_COLUMNS).writeStream.format("parquet").option("path", target_dir)
    return _start(writer, checkpoint_dir, "fixture_ingest", available_now)


def start_event_ingest(spark: SparkSession, landing_dir: str, target_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append the shots of newly landed event rows to the table of shot events.

    ``landing_dir`` receives match_events rows as Parquet files.  A shot is
    stored once, whether or not its match is known yet.  Only one query may
    write to ``target_dir`` at a time.
    """
    # A new checkpoint counts its batches from zero again.
    source = f"source={hashlib.sha1(checkpoint_dir.encode()).hexdigest()[:12]}"

    def append(batch: DataFrame, number: int) -> None:
        spark, own = batch.sparkSession, f"{source}/batch={number}"
        shots = materialize(batch.dropDuplicates(["match_id", "id"]))
        reach = shots.agg(F.min("match_id").alias("low"), F.max("match_id").alias("high")).first()
        if reach["low"] is not None and present_paths(spark, target_dir):
            stored = (spark.read.schema(batch.schema).parquet(target_dir)
                      .filter(F.col("match_id").between(reach["low"], reach["high"]))
                      .filter(~F.col("_metadata.file_path").contains(f"/{own}/")))
            shots = shots.join(stored.select("match_id", "id"), ["match_id", "id"], "left_anti").select(*batch.columns)
        # Sorted files let a later batch skip matches that it does not touch.
        shots.repartitionByRange("match_id").sortWithinPartitions("match_id").write.mode("overwrite").parquet(f"{target_dir}/{own}")

    events = _file_stream(spark, landing_dir, MATCH_EVENTS)
    shots = events.filter(bronze.is_shot()).select(*bronze.SHOT_EVENT_COLUMNS)
    return _start(shots.writeStream.foreachBatch(append), checkpoint_dir, "event_ingest", available_now)


def fixture_ingest_schema(spark: SparkSession):
    """Schema of the qualifier matches table written by the fixture ingest."""
    empty = spark.createDataFrame([], RAW_PAYLOADS)
    return finished_fixture_rows(empty).select(*FIXTURE_INGEST_COLUMNS).schema


def event_ingest_schema(spark: SparkSession):
    """Schema of the table of shot events written by the event ingest."""
    return spark.createDataFrame([], MATCH_EVENTS).select(*bronze.SHOT_EVENT_COLUMNS).schema


def ingested_shots(spark: SparkSession, target_dir: str, feed_matches: DataFrame) -> DataFrame:
    """Bronze shots of all ingested events whose match ``feed_matches`` holds."""
    shots = read_sink(spark, target_dir, event_ingest_schema(spark))
    return bronze.shots_with_context(shots, checked_broadcast(bronze.shot_match_context(feed_matches)))


def read_sink(spark: SparkSession, target_dir: str, schema) -> DataFrame:
    """The rows that an ingest has stored so far."""
    return spark.read.schema(schema).parquet(target_dir).select(*schema.fieldNames())
