"""Intermediate tables on the cluster's shared checkpoint storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The result has no lineage behind it, so a lost executor costs a re-read of
    files that every executor can see, and later steps read only the columns
    they use.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


#: Bytes of rows that Python tasks receive at once.
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Have Spark cut Arrow batches by size, too.

    By default only rows are counted, and ten thousand texts may be of any size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


#: Rows of a narrow lookup table that every task may hold.
LOOKUP_ROWS = 1_000_000


def lookup(df: DataFrame, most: int = LOOKUP_ROWS) -> DataFrame:
    """Broadcast a stored table of a few numbers a row if it is short enough.

    A longer one is joined by shuffle.
    """
    return F.broadcast(df) if df.count() <= most else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
