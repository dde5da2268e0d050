"""Quality job: check the silver tables against fixed rules and set failing rows aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.core import score_result
from touchline.sources.layers import write_layer_table


def _within(column: str, low: float, high: float) -> Column:
    return F.col(column).between(low, high)


def silver_rules() -> dict[str, dict[str, Column]]:
    """Table -> rule -> what holds for a good row.  A comparison with null passes."""
    return {
        "matches": {
            "different_teams": F.col("home_team") != F.col("away_team"),
            "has_score": F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull(),
        },
        "shots": {
            "on_pitch": _within("x", 0, 120) & _within("y", 0, 80),
            "xg_range": _within("provider_xg", 0, 1),
        },
        "team_stats": {
            "passes_fit": F.col("passes_completed") <= F.col("passes"),
            "shots_fit": F.col("shots_on_target") <= F.col("shots"),
            "percent_range": _within("pass_accuracy", 0, 100) & _within("possession", 0, 100),
        },
        "qualifiers": {
            "has_date": F.col("match_date").isNotNull(),
            "result_fits_score": F.col("home_result") == score_result("home_goals", "away_goals"),
        },
    }


def check_silver_quality(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """One row per rule: rows checked and rows that fail.

    Failing rows are written as JSON to ``<out_root>/quality/quarantine``, once
    per rule that they fail.  The silver tables are only read.
    """
    def fails(good: Column) -> Column:
        return F.coalesce(~good, F.lit(False))

    failing, reports = [], []
    for table, rules in silver_rules().items():
        rows = tables[table]
        broken = F.array_compact(F.array(*[F.when(fails(good), F.lit(rule)) for rule, good in rules.items()]))
        failing.append(rows.select(F.explode(broken).alias("rule"), F.lit(table).alias("table"),
                                   F.to_json(F.struct(*rows.columns)).alias("row")))
        counts = rows.agg(F.count(F.lit(1)).alias("checked"),
                          *[F.count_if(fails(good)).alias(rule) for rule, good in rules.items()])
        reports.append(counts.select(F.inline(F.array(*[
            F.struct(F.lit(rule).alias("rule"), F.lit(table).alias("table"), "checked", F.col(rule).alias("failed"))
            for rule in rules]))))
    write_layer_table(reduce(DataFrame.unionAll, failing), out_root, "quality", "quarantine")
    return reduce(DataFrame.unionAll, reports)
