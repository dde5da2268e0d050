"""The incremental gold job against tables computed from everything."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from touchline.sources.layers import read_table, write_table

SINCE = datetime(2019, 1, 1, tzinfo=timezone.utc)
TABLES = {"match_facts": "match_facts", "tournament_standings": "tournament_standings", "shot_features": "shot_features",
          "match_features": "tournament_match_features", "teams": "team_dimension", "qualifier_standings": "qualifier_standings"}


def _rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


def test_a_failed_write_leaves_the_table_as_it_was(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        write_table(spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id")), path)
    assert read_table(spark, path).count() == 3
    # A table may be replaced by what is computed from it.
    assert write_table(read_table(spark, path).filter("id > 0"), path).count() == 2 == read_table(spark, path).count()
