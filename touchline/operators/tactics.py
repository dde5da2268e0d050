"""How teams play: by state of the score, and who passes to whom.

Both views read each distinct event of the known tournament matches once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.bronze import conform_event_matches, distinct_events, first_match_records
from touchline.operators.common import checked_broadcast, two_sides

#: Last period that counts for the score; the next one is the shoot-out.
LAST_PERIOD = 4
#: Chance that a player's influence is passed on, as in the rank of web pages.
DAMPING = 0.85
#: Length and width of the pitch, and the side of its square zones.
LENGTH, WIDTH, ZONE = 120, 80, 10


def _known_matches(feed_matches: DataFrame) -> DataFrame:
    return conform_event_matches(first_match_records(feed_matches)).select(
        F.col("match_id").cast("bigint").alias("match_id"), "year",
        F.col("home_team_id").alias("home"), F.col("away_team_id").alias("away"))


def score_state_profile(match_events: DataFrame, feed_matches: DataFrame) -> DataFrame:
    """Passes, pressures, shots and xG of each team and its opponents while leading, level and trailing.

    A goal belongs to the state before it.  Shoot-outs don't count, nor do
    matches whose two sides share an id, or events of any other team.
    """
    kind = F.col("type.name")
    goal = (kind == "Shot") & (F.col("shot.outcome.name") == "Goal")
    measures = {"passes": (kind == "Pass").cast("int"), "pressures": (kind == "Pressure").cast("int"),
                "shots": (kind == "Shot").cast("int"), "xg": F.when(kind == "Shot", F.col("shot.xg"))}
    events = distinct_events(
        match_events, ["match_id", "id", "event_index", F.col("team.id").alias("team_id"), goal.alias("goal"),
                       *[F.coalesce(m, F.lit(0)).alias(name) for name, m in measures.items()]],
        F.col("period").between(1, LAST_PERIOD))
    matches = checked_broadcast(_known_matches(feed_matches).filter(F.col("home") != F.col("away")))
    events = events.join(matches, "match_id").filter(F.col("team_id").isin(F.col("home"), F.col("away")))
    # A match has few goals, so each event can look through all of them.
    goals = events.filter("goal").groupBy("match_id").agg(
        F.collect_list(F.struct("event_index", (F.col("team_id") == F.col("home")).alias("by_home"))).alias("goals"))
    lead = F.aggregate(F.filter("goals", lambda g: g["event_index"] < F.col("event_index")), F.lit(0),
                       lambda total, g: total + F.when(g["by_home"], 1).otherwise(-1))
    phases = (events.join(checked_broadcast(goals), "match_id", "left")
              .groupBy("year", "home", "away", "team_id", F.signum(F.coalesce(lead, F.lit(0))).alias("lead"))
              .agg(*[F.sum(m).alias(m) for m in measures]))

    def side(own: str, sign: int) -> dict[str, Column]:
        made = F.col("team_id") == F.col(own)
        return {"own_id": F.col(own), "own_lead": F.col("lead") * sign,
                **{m: F.when(made, F.col(m)).otherwise(0) for m in measures},
                **{f"{m}_against": F.when(~made, F.col(m)).otherwise(0) for m in measures}}

    state = F.when(F.col("own_lead") > 0, "leading").when(F.col("own_lead") < 0, "trailing").otherwise("level")
    return (two_sides(phases, ["year"], side("home", 1), side("away", -1))
            .groupBy("year", F.col("own_id").alias("team_id"), state.alias("state"))
            .agg(*[F.sum(c).cast("double" if m == "xg" else "bigint").alias(c)
                   for m in measures for c in (m, f"{m}_against")]))


def pass_links(match_events: DataFrame, feed_matches: DataFrame) -> DataFrame:
    """(year, team_id, passer, receiver, passes) with the smallest name given to each player.

    A link is a pass whose match's next event is its reception by another player
    of the same team.  Of events with one index the smallest id counts as next.
    """
    events = distinct_events(match_events, ["match_id", "id", "event_index", F.col("type.name").alias("type"),
                                            F.col("team.id").alias("team_id"), "player"])
    events = events.join(checked_broadcast(_known_matches(feed_matches).select("match_id", "year")), "match_id")
    # A match has some thousand distinct events, however often its file landed.
    order = Window.partitionBy("match_id").orderBy("event_index")
    moments = events.groupBy("match_id", "event_index").agg(
        F.min_by(F.struct("type", "team_id", "player"), "id").alias("first"),
        F.collect_list(F.when(F.col("type") == "Pass", F.struct("year", "team_id", "player"))).alias("passes"))
    linked = moments.withColumn("next", F.lead("first").over(order)).filter("next.type = 'Ball Receipt*'")
    linked = linked.select("next", F.inline("passes")).filter(
        (F.col("team_id") == F.col("next.team_id")) & (F.col("player.id") != F.col("next.player.id")))
    return linked.groupBy("year", "team_id", F.col("player.id").alias("passer"), F.col("next.player.id").alias("receiver")).agg(
        F.count("*").alias("passes"), F.min("player.name").alias("passer_name"), F.min("next.player.name").alias("receiver_name"))


def passing_network(links: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Passes given and received by each player, and the influence that follows from them.

    Within a team and year every player hands on ``damping`` of their influence,
    shared out by passes given; who gives none shares with all.  ``influence``
    sums to one.
    """
    def ranked(group: pd.DataFrame) -> pd.DataFrame:
        # The players of one team in one year, so the matrix is small.
        players, place = np.unique(np.concatenate([group["passer"], group["receiver"]]), return_inverse=True)
        size, half = len(players), len(group)
        passes = np.zeros((size, size))
        np.add.at(passes, (place[:half], place[half:]), group["passes"].to_numpy(float))
        given, received = passes.sum(axis=1), passes.sum(axis=0)
        shares = np.where(given[:, None] > 0, passes / np.maximum(given, 1)[:, None], 1 / size)
        influence = np.linalg.solve(np.eye(size) - damping * shares.T, np.full(size, (1 - damping) / size))
        names = pd.concat([group[["passer", "passer_name"]].set_axis(["id", "name"], axis=1),
                           group[["receiver", "receiver_name"]].set_axis(["id", "name"], axis=1)]).dropna()
        # Code points order names as UTF-8 bytes do.
        first = names.groupby("id")["name"].agg(min).reindex(players)
        return pd.DataFrame({"year": group["year"].iloc[0], "team_id": group["team_id"].iloc[0], "player_id": players,
                             "player": first.where(first.notna(), None).to_numpy(), "given": given.astype(int),
                             "received": received.astype(int), "influence": influence})

    return links.groupBy("year", "team_id").applyInPandas(
        ranked, "year bigint, team_id bigint, player_id bigint, player string, given bigint, received bigint, influence double")


def _zone(location: str) -> Column:
    """Number of the zone that a location lies in; null without two coordinates on the pitch."""
    x, y = F.get(location, F.lit(0)), F.get(location, F.lit(1))
    column, row = (F.least(F.floor(c / ZONE), F.lit(size // ZONE - 1)) for c, size in ((x, LENGTH), (y, WIDTH)))
    return F.when(x.between(0, LENGTH) & y.between(0, WIDTH), column * (WIDTH // ZONE) + row).cast("int")


def ball_moves(match_events: DataFrame, feed_matches: DataFrame) -> DataFrame:
    """What each player did with the ball, by zone: (year, team_id, player_id, zone, target) with counts.

    Actions are located passes, carries and shots.  ``target`` is the zone of the
    match's next event, pressures aside, if the same team has it; it is null for
    shots and lost balls.  Shoot-outs don't count.
    """
    kind = F.col("type.name")
    events = distinct_events(
        match_events, ["match_id", "id", "event_index", kind.alias("kind"), F.col("team.id").alias("team_id"), "player",
                       _zone("location").alias("zone"), F.coalesce(F.col("shot.outcome.name") == "Goal", F.lit(False)).alias("goal")],
        F.col("period").between(1, LAST_PERIOD) & (kind != "Pressure"))
    events = events.join(checked_broadcast(_known_matches(feed_matches).select("match_id", "year")), "match_id")
    # A match has some thousand distinct events, however often its file landed.
    following = F.lead(F.struct("team_id", "zone")).over(Window.partitionBy("match_id").orderBy("event_index", "id"))
    shot = F.col("kind") == "Shot"
    return (events.withColumn("next", following).filter(F.col("kind").isin("Pass", "Carry", "Shot") & F.col("zone").isNotNull())
            .groupBy("year", "team_id", F.col("player.id").alias("player_id"), "zone",
                     F.when(~shot & (F.col("next.team_id") == F.col("team_id")), F.col("next.zone")).alias("target"))
            .agg(F.count("*").alias("actions"), F.count_if(shot).alias("shots"), F.count_if(shot & F.col("goal")).alias("goals"),
                 F.min("player.name").alias("player")))


def zone_threat(moves: DataFrame) -> DataFrame:
    """(zone, threat): the chance that a team with the ball there scores before losing it.

    A zone is worth the share of its actions that are goals, plus the worth of the
    zones that the others lead to.
    """
    # At most one row per pair of zones.
    rows = moves.groupBy("zone", "target").agg(F.sum("actions").alias("actions"), F.sum("goals").alias("goals")).toPandas()
    size = LENGTH * WIDTH // ZONE ** 2
    actions = np.maximum(np.bincount(rows["zone"], rows["actions"], size), 1)
    scored = np.bincount(rows["zone"], rows["goals"], size) / actions
    kept = rows.dropna(subset="target")
    onward = np.zeros((size, size))
    onward[kept["zone"], kept["target"].astype(int)] = kept["actions"]
    onward /= actions[:, None]
    threat, gain = np.zeros(size), scored
    while gain.max() > 1e-12:
        threat, gain = threat + gain, onward @ gain
    return moves.sparkSession.createDataFrame(list(enumerate(threat.tolist())), "zone int, threat double")


def player_threat(moves: DataFrame) -> DataFrame:
    """How much each player's passes and carries raised their team's chance of a goal.

    ``added`` sums, over the balls that stayed with the team, the threat of the
    zone they reached less that of the zone they came from.
    """
    threat = F.broadcast(zone_threat(moves))
    reached = threat.select(F.col("zone").alias("target"), F.col("threat").alias("reached"))
    return (moves.join(threat, "zone").join(reached, "target", "left").groupBy("year", "team_id", "player_id")
            .agg(F.min("player").alias("player"), F.sum(F.col("actions") - F.col("shots")).alias("moves"),
                 F.sum(F.when(F.col("target").isNotNull(), F.col("actions")).otherwise(0)).alias("kept"),
                 F.coalesce(F.sum(F.col("actions") * (F.col("reached") - F.col("threat"))), F.lit(0.0)).alias("added")))
