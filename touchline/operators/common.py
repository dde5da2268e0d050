"""Building blocks shared by the table operators.

* ``keep_first``: one row per key by an explicit order, as an aggregate, so a
  key with very many copies is reduced inside each map task before any
  shuffle (a window would sort the whole group in one task).
* ``checked_broadcast``: broadcast a lookup only after counting it.
* ``resolve_names``: exact alias lookup against a (checked) lookup table.
* ``two_sides``: one row per match side from home / away columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Largest lookup table that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000

_counted: dict[int, int] = {}


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` holds at most ``max_rows`` rows, else ``df``.

    The count is taken once per distinct plan.  A table over the bound is
    left to the planner, which joins it by shuffle (or by broadcast if its
    runtime size turns out small).
    """
    key = df.semanticHash()
    if key not in _counted:
        _counted[key] = df.count()
    return F.broadcast(df) if _counted[key] <= max_rows else df


def broadcast_one_row(df: DataFrame) -> DataFrame:
    """Broadcast a global aggregate (no grouping keys): it has exactly one row."""
    return F.broadcast(df)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the reliable checkpoint folder and continue from the files.

    Used for small intermediate tables that several later steps read, so the
    plan behind them runs once and a lost executor does not recompute it.
    """
    from touchline.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def asc(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Order terms for an ascending key (nulls last by default)."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNull() if nulls_last else c.isNotNull(), c]


def desc(c: Column | str, nulls_last: bool = True) -> list[Column]:
    """Order terms for a descending numeric or timestamp key."""
    c = F.col(c) if isinstance(c, str) else c
    if not nulls_last:
        raise ValueError("descending keys put nulls last")
    return [c.isNull(), -c]


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def keep_first(df: DataFrame, keys: Sequence[str], order: Iterable[Column]) -> DataFrame:
    """One row per ``keys``: the smallest by ``order`` (terms from asc / desc).

    The row's own columns break exact ties, so the pick is deterministic
    whatever the partitioning.  Runs as a partial + final aggregate: copies of
    a key are collapsed inside each map task first.  Columns without an order
    (maps, variants) travel beside the ones that are compared.
    """
    terms = [t.alias(f"o{i}") for i, t in enumerate(order)]
    ordered = [f.name for f in df.schema.fields if _orderable(f.dataType)]
    rest = [c for c in df.columns if c not in ordered]
    smallest = F.struct(*terms, F.struct(*ordered).alias("row"))
    if not rest:
        first = df.groupBy(*keys).agg(F.min(smallest).alias("_first"))
        return first.select("_first.row.*")
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*df.columns), smallest).alias("_row"))
            .select("_row.*"))


def alias_lookup(aliases: DataFrame, domain: str) -> DataFrame:
    """(alias, canonical) pairs of one domain; repeated alias rows are copies."""
    return (aliases.filter(F.col("domain") == domain)
            .select("alias", "canonical").dropDuplicates(["alias"]))


def resolve_names(df: DataFrame, lookup: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each listed column by its canonical name.

    Matching is exact (case, blanks and Unicode form count); unlisted values
    and nulls pass through.  The lookup is broadcast after a size check, so
    the fact table is never shuffled on a (possibly hot) name.
    """
    small = checked_broadcast(lookup)
    out = df
    for c in columns:
        a, k = f"_alias_{c}", f"_canon_{c}"
        side = small.select(F.col("alias").alias(a), F.col("canonical").alias(k))
        out = (out.join(side, out[c] == side[a], "left")
               .withColumn(c, F.coalesce(F.col(k), F.col(c))).drop(a, k))
    return out.select(*df.columns)


def two_sides(df: DataFrame, shared: Sequence[str], home: dict[str, Column],
              away: dict[str, Column]) -> DataFrame:
    """Two rows per input row: the home side's columns, then the away side's.

    ``home`` and ``away`` map each output column to its expression for that
    side; both must list the same names.  Built with ``inline`` over a
    two-element array, so it is a narrow per-row transformation.
    """
    names = list(home)
    if list(away) != names:
        raise ValueError("home and away must define the same columns")
    sides = F.array(
        F.struct(*[home[n].alias(n) for n in names]),
        F.struct(*[away[n].alias(n) for n in names]))
    return df.select(*shared, F.inline(sides))
