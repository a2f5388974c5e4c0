"""Choosing players: the best eleven of every club, and the best buys of every position.

Each function takes a session and the folder holding ``players``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.operators import lookup
from rosterlens.plans import roster
from rosterlens.plans.market import ELEVEN
from rosterlens.plans.skills import position_rating
from rosterlens.sources.readers import read_players

BUY_COLUMNS = ["player_id", "name", "position", "age", "overall", "potential", "value"]


def strongest_eleven(ratings: np.ndarray) -> tuple[int, list[int]] | None:
    """The greatest sum of one rating per place by different players, and who plays where.

    ``ratings[player, place]`` is -1 where a player can't play. Players are taken one by
    one, keeping the best way to fill every set of places. None if not all can be filled.
    """
    n_players, n_places = ratings.shape
    sets = np.arange(1 << n_places)
    without = [sets[sets >> place & 1 == 0] for place in range(n_places)]
    best = np.full(len(sets), -1)
    best[0] = 0
    chosen = np.full((n_players, len(sets)), -1, np.int8)
    for player in range(n_players):
        before = best.copy()
        for place in np.flatnonzero(ratings[player] >= 0):
            rest = without[place]
            full = rest | 1 << place
            strength = np.where(before[rest] >= 0, before[rest] + ratings[player, place], -1)
            better = strength > best[full]
            best[full[better]] = strength[better]
            chosen[player, full[better]] = place
    if best[-1] < 0:
        return None
    team, left = [-1] * n_places, len(sets) - 1
    for player in reversed(range(n_players)):
        place = chosen[player, left]
        if left and place >= 0:
            team[place] = player
            left ^= 1 << int(place)
    return int(best[-1]), team


def best_elevens(players: DataFrame) -> DataFrame:
    """``club``, ``strength`` and ``player_ids`` (in the order of ``ELEVEN``) of every club that can field an eleven.

    Goalkeepers are rated by ``overall``, all others by their rating at the place. Only a
    club's eleven best at each place can matter, as the other places take at most ten of
    them, so a club's group stays small however many players it has.
    """
    places = [F.when(F.col("position") == "GK", F.col("overall")), *[position_rating(place.lower()) for place in ELEVEN[1:]]]
    rated = F.array(*[F.struct(F.lit(i).alias("place"), rating.alias("rating")) for i, rating in enumerate(places)])
    rows = players.filter("club is not null").select("club", "player_id", F.inline(rated)).filter("rating is not null")
    rows = rows.groupBy("club", "place", "player_id").agg(F.max("rating").alias("rating"))
    best_first = Window.partitionBy("club", "place").orderBy(F.desc("rating"), "player_id")
    rows = rows.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= len(ELEVEN)).drop("rank")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        ids, player = np.unique(rows["player_id"].to_numpy(), return_inverse=True)
        ratings = np.full((len(ids), len(ELEVEN)), -1)
        ratings[player, rows["place"]] = rows["rating"]
        found = strongest_eleven(ratings)
        team = [(rows["club"].iloc[0], found[0], ids[found[1]].tolist())] if found else []
        return pd.DataFrame(team, columns=["club", "strength", "player_ids"])

    return rows.groupBy("club").applyInPandas(choose, "club string, strength long, player_ids array<bigint>")


def best_eleven_by_club(spark: SparkSession, root: str) -> DataFrame:
    """Every club's strongest eleven, each player at the place where it helps most."""
    return best_elevens(read_players(spark, root))


def unbeaten(offers: pd.DataFrame) -> pd.DataFrame:
    """The offers of one position that no other beats on ``overall``, ``potential`` and ``value`` together.

    There is one offer, the cheapest, for each pair of ratings.
    """
    offers = offers.sort_values(["overall", "potential"], ascending=False)
    levels, level = np.unique(offers["potential"].to_numpy(), return_inverse=True)
    cheapest = np.full(len(levels), np.inf)  # of the offers so far with at least that potential
    kept = []
    for place, value in zip(level, offers["value"], strict=True):
        kept.append(value < cheapest[place])
        cheapest[: place + 1] = np.minimum(cheapest[: place + 1], value)
    return offers[kept]


def best_buys(rows: DataFrame) -> DataFrame:
    """Rows that no other of their position beats: rated and promising at least as much for no more money."""
    pair = ["position", "overall", "potential"]
    offers = rows.groupBy(*pair).agg(F.min("value").alias("value"))
    best = offers.groupBy("position").applyInPandas(unbeaten, offers.schema)
    return rows.join(lookup.bounded_broadcast(best.checkpoint()), [*pair, "value"], "left_semi")


def best_buys_by_position(spark: SparkSession, root: str) -> DataFrame:
    """A shortlist for the transfer market: the players that no other of their position beats."""
    rows = roster.complete_rows(roster.drop_unused(read_players(spark, root))).filter("value > 0")
    return best_buys(rows).select(*BUY_COLUMNS)
