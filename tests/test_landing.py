"""Landing and extracting files: nothing that was stored before gets lost or altered."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from tests.support import data_dir
from touchline.plans.extracts import write_qualifier_csv
from touchline.sources.payloads import land_raw_payloads
from touchline.sources.raw import RAW_PAYLOADS, read_raw_table


def test_landing_more_files_of_a_day_keeps_the_others(spark):
    table = tempfile.mkdtemp(prefix="landing-") + "/payloads"
    day = dt.date(2025, 3, 21)

    def rows(*files):  # made-up response bodies
        made = [{"path": p, "kind": "fixtures", "pull_date": day, "body": body,
                 "landed_at": dt.datetime(2025, 3, 21, hour)} for p, body, hour in files]
        return spark.createDataFrame([tuple(r.get(f.name) for f in RAW_PAYLOADS) for r in made], RAW_PAYLOADS)

    land_raw_payloads(rows(("a.json", "old", 1), ("b.json", "b", 1)), table)
    land_raw_payloads(rows(("c.json", "c", 2)), table)
    got = land_raw_payloads(rows(("a.json", "new", 3)), table)
    assert sorted((r.path, r.body) for r in got.collect()) == [
        ("a.json", "new"), ("b.json", "b"), ("c.json", "c")]


def test_written_qualifier_csv_holds_every_cell_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="extract-") + "/csv"
    lines = write_qualifier_csv(read_raw_table(spark, data_dir("sf0.001"), "csv_results"), folder)
    cells = []
    for name in glob.glob(f"{folder}/part-*.csv"):
        with open(name, encoding="utf-8", newline="") as f:
            cells += [tuple(r) for r in csv.reader(f, escapechar="\\")][1:]
    expected = lines.select(*[F.coalesce(c, F.lit("")) for c in lines.columns]).collect()
    assert sorted(cells) == sorted(map(tuple, expected))
