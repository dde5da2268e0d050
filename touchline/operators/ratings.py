"""Team strength from results, corrected for the strength of the opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.common import materialize, two_sides

#: Largest goal difference that a team's rating may leave unexplained.
UNEXPLAINED = 1e-12


def _pools(pairs: DataFrame) -> DataFrame:
    """(team, pool): the smallest name among all teams linked through opponents.

    Every team takes the smallest pool that it, its opponents or the team its
    own pool is named after know of, until none changes.
    """
    pools = materialize(pairs.groupBy("team").agg(F.least("team", F.min("opponent")).alias("pool")))
    while True:
        known = pools.select(F.col("team").alias("opponent"), F.col("pool").alias("seen"))
        met = pairs.join(known, "opponent").groupBy("team").agg(F.min("seen").alias("met"))
        named = known.select(F.col("opponent").alias("pool"), F.col("seen").alias("named"))
        moved = materialize(pools.join(met, "team").join(named, "pool").select(
            "team", F.least("pool", "met", "named").alias("pool"), F.col("pool").alias("before")))
        pools = moved.select("team", "pool")
        if moved.filter(F.col("pool") != F.col("before")).isEmpty():
            return pools


def _rated(group: pd.DataFrame) -> pd.DataFrame:
    """Solve the ratings of one pool by conjugate gradients over its pairs of opponents."""
    own, teams = pd.factorize(group["team"])
    other = pd.Index(teams).get_indexer(group["opponent"])
    met = group["games"].to_numpy(float)
    games = np.bincount(own, met)
    margin = np.bincount(own, group["margin"].to_numpy(float))
    rating, rest = np.zeros(len(teams)), margin.copy()
    step, size = np.zeros(len(teams)), 1.0
    for _ in range(20 * len(teams)):
        if np.abs(rest).max() <= UNEXPLAINED * max(1.0, np.abs(margin).max()):
            break
        scaled = rest / games
        size, before = rest @ scaled, size
        step = scaled + size / before * step
        change = games * step - np.bincount(own, met * step[other])
        length = size / (step @ change)
        rating, rest = rating + length * step, rest - length * change
    return pd.DataFrame({"team": teams, "games": games.astype(int), "avg_margin": margin / games,
                         "rating": rating - rating.mean(), "pool": group["pool"].iloc[0]})


def team_strength_ratings(matches: DataFrame) -> DataFrame:
    """Goals per match by which each team beats the average team of its pool.

    ``matches`` has home_team, away_team, home_goals and away_goals.  A team's
    rating is its mean goal difference plus the mean rating of its opponents.
    Teams are compared only where a chain of matches links them: such a pool
    bears its smallest name, and its ratings have mean 0.  Matches without a
    score or a name, or of a team against itself, don't count.

    Matches are first summed for each pair of opponents, so a task solves a
    pool from one row per pair, however many matches they played.
    """
    played = matches.filter(
        (F.col("home_team") != F.col("away_team")) & (F.col("home_team") != "nan") & (F.col("away_team") != "nan")
        & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull())
    lead = F.col("home_goals") - F.col("away_goals")
    sides = two_sides(played, [],
                      home={"team": F.col("home_team"), "opponent": F.col("away_team"), "lead": lead},
                      away={"team": F.col("away_team"), "opponent": F.col("home_team"), "lead": -lead})
    pairs = materialize(sides.groupBy("team", "opponent").agg(
        F.count("*").alias("games"), F.sum("lead").alias("margin")))
    return pairs.join(_pools(pairs), "team").groupBy("pool").applyInPandas(
        _rated, "team string, games bigint, avg_margin double, rating double, pool string")
