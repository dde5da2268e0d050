"""Layer storage: named Parquet tables under a caller-given root.

Every write of a table is a new version in a folder of its own.  Readers take
the newest complete one, so a write that fails midway leaves the table as it
was, and a plan may read the table that it replaces.  Earlier versions stay
until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the complete versions of a table, oldest first."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/v*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_versions(spark, path))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the table's next version and return it as read from there."""
    spark = df.sparkSession
    held = _versions(spark, path)
    number = int(held[-1].rsplit("/v", 1)[1].split("-")[0]) + 1 if held else 0
    version = f"{path}/v{number:012}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version)
    return spark.read.parquet(version)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    versions = _versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table at {path}")
    return spark.read.parquet(versions[-1])


def write_layer_table(df: DataFrame, root: str, layer: str, table: str,
                      skip_empty: bool = False) -> int:
    """Replace ``<root>/<layer>/<table>`` by ``df``; return the row count.

    The table is written once and counted from the written files, so the
    plan that produced it runs only once.  An empty result is written as a
    typed empty table, unless ``skip_empty`` is set: then the table already
    there is kept and 0 is returned.
    """
    if skip_empty and df.isEmpty():
        return 0
    return write_table(df, layer_path(root, layer, table)).count()


def read_layer_table(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    return read_table(spark, layer_path(root, layer, table))
