"""Job queries: layer builds and the qualifier CSV extract.

The jobs write into the session workspace, in a folder private to the raw
data set, and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.catalog.tables import FootballTables, dataset_workspace
from touchline.plans import layers
from touchline.plans.extracts import write_qualifier_csv
from touchline.sources.layers import layer_path, table_exists


def layer_root(spark: SparkSession, root: str) -> str:
    """Where the layer tables of this raw data set are written."""
    return dataset_workspace(spark, root, "layers")


def build_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Write the four bronze tables; one row per table with its row count."""
    return layers.build_bronze(spark, root, layer_root(spark, root))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Write the four silver tables from the bronze ones (bronze is built if absent)."""
    out = layer_root(spark, root)
    if not table_exists(spark, layer_path(out, "bronze", "matches")):
        layers.build_bronze(spark, root, out)
    return layers.build_silver(spark, root, out)


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    """Write the six gold tables from the silver ones (earlier layers built if absent)."""
    out = layer_root(spark, root)
    if not table_exists(spark, layer_path(out, "silver", "matches")):
        if not table_exists(spark, layer_path(out, "bronze", "matches")):
            layers.build_bronze(spark, root, out)
        layers.build_silver(spark, root, out)
    return layers.build_gold(spark, root, out)


def refresh_gold_from_raw(spark: SparkSession, root: str) -> DataFrame:
    """Run bronze, silver and gold in order; fourteen (layer, table, rows) rows."""
    return layers.refresh_gold_from_raw(spark, root, layer_root(spark, root))


def extract_qualifier_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the current qualifier lines as a headed CSV and return them."""
    lines = FootballTables.from_parquet(spark, root).raw.csv_results
    path = dataset_workspace(spark, root, "extracts", f"qualifiers-{uuid.uuid4().hex[:12]}.csv")
    return write_qualifier_csv(lines, path)
