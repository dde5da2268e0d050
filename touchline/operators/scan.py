"""Running totals and positions that stay balanced when one group is huge.

A window ``partitionBy(group).orderBy(...)`` sends a whole group to one task,
and an unpartitioned window sends the whole table to one task.  Here the
rows are instead range-partitioned on (group, order): a hot group is spread
over many tasks, each task computes running sums over its own slice, and a
small table of per-slice totals supplies the offset every slice starts from.

The slice number of each row is pinned with a reliable checkpoint (in the
session's ``spark.checkpoint.dir``), so a recomputed task after an executor
loss sees exactly the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.session import checkpoint_dir

_SLICE = "_slice"


def _num_slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _names(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                   values: dict[str, Column | str], inclusive: bool = False,
                   slices: int | None = None) -> DataFrame:
    """Add, per ``values`` entry, the sum of that value over earlier rows of the group.

    ``order`` must order the rows of a group totally (ties would make
    "earlier" ambiguous); it may hold sort expressions such as
    ``F.col("d").asc_nulls_last()``.  With ``inclusive`` the row itself is
    counted too.  Output: the input columns plus one column per ``values``
    key; the sums are of the value's type (cast to bigint for counts).
    """
    checkpoint_dir(df.sparkSession)
    value_cols = {name: (F.col(v) if isinstance(v, str) else v).alias(f"_v_{name}")
                  for name, v in values.items()}
    order_cols = _names(order)
    staged = df.select("*", *value_cols.values())
    ranged = (staged.repartitionByRange(_num_slices(df, slices),
                                        *[F.col(g) for g in groups], *order_cols)
              .withColumn(_SLICE, F.spark_partition_id()))
    ranged = ranged.checkpoint(eager=True)

    totals = ranged.groupBy(_SLICE, *groups).agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in values])
    before = Window.partitionBy(*groups).orderBy(_SLICE).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(
        _SLICE, *groups,
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}")
          for name in values])

    upto = 0 if inclusive else -1
    local_w = (Window.partitionBy(_SLICE, *groups).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, upto))
    local = ranged.select(
        "*", *[F.coalesce(F.sum(f"_v_{name}").over(local_w), F.lit(0)).alias(f"_l_{name}")
               for name in values])

    cond = local[_SLICE] == offsets[_SLICE]
    for g in groups:
        cond = cond & local[g].eqNullSafe(offsets[g])
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        *[(F.col(f"_l_{name}") + F.col(f"_o_{name}")).alias(name) for name in values])


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     slices: int | None = None) -> DataFrame:
    """Number the rows 1, 2, ... in ``order`` across the whole table."""
    out = running_totals(df, [], order, {name: F.lit(1).cast("bigint")},
                         inclusive=True, slices=slices)
    return out.withColumn(name, F.col(name).cast("bigint"))


def group_ranks(df: DataFrame, groups: Sequence[str], order: Sequence[Column | str],
                name: str = "rank", slices: int | None = None) -> DataFrame:
    """0-based position of each row within its group, in ``order``."""
    out = running_totals(df, groups, order, {name: F.lit(1).cast("bigint")},
                         inclusive=False, slices=slices)
    return out.withColumn(name, F.col(name).cast("bigint"))
