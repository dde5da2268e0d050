"""Title odds: the knockout tournament, played many times."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = 50_000
SEED = 42
#: Tournaments that are played at once; each batch has a seed of its own.
_BATCH = 1000


def play(home_wins: np.ndarray, runs: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """How often each team wins, and is among the last two, in ``runs`` tournaments.

    ``home_wins[a, b]`` is the chance that a, at home, gets past b.  Those left
    are drawn into pairs anew each round; with an odd number one team rests.
    """
    left = np.tile(np.arange(len(home_wins)), (runs, 1))
    last_two = left
    while left.shape[1] > 1:
        left = rng.permuted(left, axis=1)
        last_two = left if left.shape[1] == 2 else last_two
        pairs = left.shape[1] // 2
        home, away = left[:, :pairs], left[:, pairs:2 * pairs]
        won = rng.random(home.shape) < home_wins[home, away]
        left = np.concatenate([np.where(won, home, away), left[:, 2 * pairs:]], axis=1)
    size = len(home_wins)
    return np.bincount(left.ravel(), minlength=size), np.bincount(last_two.ravel(), minlength=size)


def title_odds(pairings: DataFrame, runs: int = RUNS, seed: int = SEED) -> DataFrame:
    """Chance of each team, in percent, to win the title and to reach the final.

    ``pairings`` has ``home_team``, ``away_team`` and the percentages ``p_home``,
    ``p_draw`` and ``p_away`` for every ordered pair of an edition's teams, some
    dozens.  A draw is settled by an even chance.  The runs are spread over
    tasks; the same pairings and seed give the same odds.
    """
    spark = pairings.sparkSession
    rows = pairings.select("home_team", "away_team", ((F.col("p_home") + F.col("p_draw") / 2) / (
        F.col("p_home") + F.col("p_draw") + F.col("p_away"))).alias("p")).toPandas()
    teams = sorted(set(rows["home_team"]) | set(rows["away_team"]))
    place = {team: k for k, team in enumerate(teams)}
    home_wins = np.full((len(teams), len(teams)), 0.5)
    home_wins[rows["home_team"].map(place), rows["away_team"].map(place)] = rows["p"]

    def batches(parts: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for batch in part["id"]:
                titles, finals = play(home_wins, min(_BATCH, runs - batch * _BATCH), np.random.default_rng([seed, batch]))
                yield pd.DataFrame({"team": teams, "titles": titles, "finals": finals})

    if not teams:
        return spark.createDataFrame([], "team string, title_pct double, final_pct double")
    number = -(-runs // _BATCH)
    played = spark.range(0, number, 1, number).mapInPandas(batches, "team string, titles long, finals long")
    return played.groupBy("team").agg((F.sum("titles") * 100 / runs).alias("title_pct"),
                                      (F.sum("finals") * 100 / runs).alias("final_pct"))
