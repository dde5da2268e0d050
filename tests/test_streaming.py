"""Streaming ingest: restarts, repeated files and agreement with the batch operators."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.support import data_dir
from touchline.operators import bronze
from touchline.sources.raw import MATCH_EVENTS, RAW_PAYLOADS, read_raw_table
from touchline.streaming import ingest


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _fixture(fid, status, home, away, hg, ag):
    return {"fixture": {"id": fid, "date": "2025-03-21T18:00:00+00:00",
                        "status": {"short": status}, "venue": {"name": "Ground"}},
            "league": {"round": None},
            "teams": {"home": {"id": fid * 10, "name": home}, "away": {"id": fid * 10 + 1, "name": away}},
            "goals": {"home": hg, "away": ag}}


def _payload_rows(spark, rows):
    return spark.createDataFrame(
        [(p, None, k, None, None, b) for p, k, b in rows], RAW_PAYLOADS).withColumn(
        "landed_at", F.current_timestamp())


def test_fixture_ingest_processes_each_landed_file_once(spark):
    folder = tempfile.mkdtemp(prefix="fixture-ingest-")
    landing, sink, ckpt = f"{folder}/landing", f"{folder}/sink", f"{folder}/ckpt"
    # Made-up daily fixture responses for the test.
    day1 = json.dumps({"errors": [], "response": [_fixture(1, "FT", "A", "B", 2, 0),
                                                  _fixture(2, "NS", "C", "D", None, None)]})
    day2 = json.dumps({"errors": [], "response": [_fixture(2, "FT", "C", "D", None, 1)]})
    bad = json.dumps({"errors": {"rate": "limit"}, "response": [_fixture(3, "FT", "E", "F", 1, 1)]})
    first = _payload_rows(spark, [("raw/d1/fixtures.json", "fixtures", day1),
                                  ("raw/d1/stats_1.json", "stats", "{}")])
    first.write.mode("append").parquet(landing)
    _run(ingest.start_fixture_ingest(spark, landing, sink, ckpt))
    schema = ingest.fixture_ingest_schema(spark)
    assert ingest.read_sink(spark, sink, schema).count() == 1

    second = _payload_rows(spark, [("raw/d2/fixtures.json", "fixtures", day2),
                                   ("raw/d2/bad.json", "fixtures", bad),
                                   ("raw/d1/fixtures.json", "fixtures", day1)])  # landed again
    second.write.mode("append").parquet(landing)
    _run(ingest.start_fixture_ingest(spark, landing, sink, ckpt))
    _run(ingest.start_fixture_ingest(spark, landing, sink, ckpt))  # nothing new

    got = ingest.read_sink(spark, sink, schema)
    rows = sorted((r["match_id"], r["home_goals"], r["away_goals"], r["home_result"])
                  for r in got.collect())
    assert rows == [("fixture_1", 2, 0, "win"), ("fixture_1", 2, 0, "win"),
                    ("fixture_2", 0, 1, "loss")]
    batch = ingest.finished_fixture_rows(spark.read.schema(RAW_PAYLOADS).parquet(landing))
    assert sorted(batch.collect()) == sorted(got.collect())


def test_event_ingest_equals_batch_shots_with_repeated_files(spark):
    root = data_dir("sf0.001")
    events = read_raw_table(spark, root, "match_events")
    feed = read_raw_table(spark, root, "feed_matches")
    folder = tempfile.mkdtemp(prefix="event-ingest-")
    landing, sink, ckpt = f"{folder}/landing", f"{folder}/sink", f"{folder}/ckpt"
    early = events.filter(F.col("event_index") <= 1500)
    late = events.filter((F.col("event_index") > 1500) | F.col("event_index").isNull())
    for part in (early, late, early):  # the early files land a second time
        part.write.mode("append").parquet(landing)
        _run(ingest.start_event_ingest(spark, landing, sink, ckpt))
    assert ingest.ingested_shots(spark, sink, feed.limit(0)).isEmpty()
    got = ingest.ingested_shots(spark, sink, feed)  # the matches are known only now
    expected = bronze.event_shots(events, feed)
    assert got.count() == got.select("event_id").distinct().count()
    assert sorted(got.collect()) == sorted(expected.select(*got.columns).collect())


def _shots(spark, ids):
    """Made-up shots: (match id, event id)."""
    return spark.createDataFrame([(m, e) for m, e in ids], "match_id bigint, id string").select(*[
        F.col(f.name) if f.name in ("match_id", "id") else
        (F.from_json(F.lit('{"name": "Shot"}'), f.dataType) if f.name == "type" else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in MATCH_EVENTS.fields])


def test_event_ingest_keeps_no_state_over_many_waves(spark):
    folder = tempfile.mkdtemp(prefix="event-waves-")
    landing, sink, ckpt = f"{folder}/landing", f"{folder}/sink", f"{folder}/ckpt"
    seen = set()
    for wave in range(4):
        # A new match, and two that came before: one again, one with a shot more.
        ids = [(wave, f"{wave}-{k}") for k in range(5)] + [(max(wave - 1, 0), f"{max(wave - 1, 0)}-{k}") for k in range(5)]
        ids += [(0, f"late-{wave}"), (0, f"late-{wave}")]
        seen |= set(ids)
        _shots(spark, ids).write.mode("append").parquet(landing)
        query = ingest.start_event_ingest(spark, landing, sink, ckpt)
        _run(query)
        assert not query.lastProgress or not query.lastProgress["stateOperators"]
    stored = ingest.read_sink(spark, sink, ingest.event_ingest_schema(spark))
    assert sorted((r["match_id"], r["id"]) for r in stored.collect()) == sorted(seen)

    # Another checkpoint reads everything anew: nothing is added, nothing replaced.
    _run(ingest.start_event_ingest(spark, landing, sink, f"{folder}/other"))
    stored = ingest.read_sink(spark, sink, ingest.event_ingest_schema(spark))
    assert sorted((r["match_id"], r["id"]) for r in stored.collect()) == sorted(seen)


def test_a_batch_that_is_run_again_replaces_itself(spark):
    folder = tempfile.mkdtemp(prefix="event-retry-")
    landing, sink, ckpt = f"{folder}/landing", f"{folder}/sink", f"{folder}/ckpt"
    _shots(spark, [(1, "a"), (2, "b")]).write.parquet(landing)
    _run(ingest.start_event_ingest(spark, landing, sink, ckpt))
    # As if the job had stopped after the write, before the batch was marked as done.
    for name in ("0", ".0.crc"):
        os.rename(f"{ckpt}/commits/{name}", f"{folder}/{name}")
    _run(ingest.start_event_ingest(spark, landing, sink, ckpt))
    stored = ingest.read_sink(spark, sink, ingest.event_ingest_schema(spark))
    assert sorted(r["id"] for r in stored.collect()) == ["a", "b"]
