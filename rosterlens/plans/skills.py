"""What players can do: similar players, skills that go with value, better positions.

Each function takes a session and the folder holding ``players``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.operators import cleaning, lookup, rank_correlation, stats
from rosterlens.plans import roster
from rosterlens.sources.readers import read_players
from rosterlens.sources.schemas import RATING_COLUMNS, SKILL_COLUMNS

ATTRIBUTES = [
    "age", "overall", "potential", "special", "international_reputation", "weak_foot", "skill_moves", *SKILL_COLUMNS,
]
# Rows that meet in one task when skills are compared, and how many pairs it holds at a time.
BLOCK_ROWS = 100_000
CELL_PAIRS = 4_000_000
POSITION_RATING = r"\A[0-9]{1,3}\+[0-9]{1,3}\z"


def closest(cohort: pa.Table, others: pa.Table, n: int) -> pa.Table:
    """Pairs of a cohort row and another player's row, at least all among the cohort row's ``n`` closest players here."""
    ids, other_ids = (table["player_id"].to_numpy() for table in (cohort, others))
    found = [np.zeros((0, 3), np.int64)]
    if len(ids) and len(other_ids):
        wanted, skills = (
            table["skills"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1).astype(np.float64)
            for table in (cohort, others)
        )
        # Whole numbers near zero, so that every sum below is exact.
        wanted, skills = wanted - wanted[0], skills - wanted[0]
        lengths = (skills * skills).sum(axis=1)
        # One row of each player; one more than n of them, as the cohort's player may be among them.
        players = np.unique(other_ids, return_index=True)[1]
        step = max(1, CELL_PAIRS // len(other_ids))
        for at in range(0, len(ids), step):
            part = wanted[at : at + step]
            apart = (part * part).sum(axis=1)[:, None] + lengths - 2 * (part @ skills.T)
            if len(players) > n:
                one_each = apart if len(players) == len(other_ids) else apart[:, players]
                near = apart <= np.partition(one_each, n, axis=1)[:, n : n + 1]
            else:
                near = np.ones(apart.shape, bool)
            one, other = np.nonzero(near)
            pairs = np.stack([ids[at + one], other_ids[other], apart[one, other].astype(np.int64)], axis=1)
            found.append(pairs[pairs[:, 0] != pairs[:, 1]])
    pairs = np.concatenate(found)
    position = pa.array([cohort["position"][0].as_py() if len(pairs) else None], pa.string())
    return pa.table({
        "position": position.take(pa.array(np.zeros(len(pairs), np.int64))),
        "player_id": pairs[:, 0], "similar_player_id": pairs[:, 1], "distance": pairs[:, 2],
    })


def most_similar(rows: DataFrame, n: int = 10) -> DataFrame:
    """For each player in the top cohort of a position, the ``n`` players there with the closest skills.

    ``rows`` are complete roster rows with their skills. A position's rows are dealt to
    blocks of about ``BLOCK_ROWS``, and its cohort likewise, should very many tie. Each
    pair of blocks meets in one task, which keeps only the closest players it saw, so
    memory doesn't grow with the roster; the few pairs left are then ranked.
    """
    skilled = lambda df: cleaning.drop_incomplete(df, SKILL_COLUMNS).select(
        "position", "player_id", F.array(*SKILL_COLUMNS).alias("skills")
    )
    cohort, others = skilled(roster.top_ranked(rows)).distinct().checkpoint(), skilled(rows)
    blocks = lambda df, name: df.groupBy("position").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))
    sizes = lookup.bounded_broadcast(blocks(others, "blocks").join(blocks(cohort, "parts"), "position").checkpoint())

    def dealt(df: DataFrame, own: str, across: str) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other side."""
        named = df.join(sizes, "position").withColumn(own, F.pmod(F.xxhash64("player_id", "skills"), own))
        named = named.withColumn(across, F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)))
        # Named anew, since both sides may come from the same columns.
        columns = ["position", "blocks", "parts", "player_id", "skills"]
        return named.select(*[F.col(name).alias(name) for name in columns])

    cell = ["position", "blocks", "parts"]
    pairs = (
        dealt(cohort, "parts", "blocks").groupBy(*cell)
        .cogroup(dealt(others, "blocks", "parts").groupBy(*cell))
        .applyInArrow(
            lambda some, all_there: closest(some, all_there, n),
            "position string, player_id long, similar_player_id long, distance long",
        )
    )
    nearest = pairs.groupBy("position", "player_id", "similar_player_id").agg(F.min("distance").alias("distance"))
    closest_first = Window.partitionBy("position", "player_id").orderBy("distance")
    return nearest.withColumn("rank", F.rank().over(closest_first)).filter(F.col("rank") <= n)


def similar_to_top_players(spark: SparkSession, root: str) -> DataFrame:
    """Possible replacements for the best players of each position."""
    return most_similar(roster.complete_rows(read_players(spark, root)))


def attribute_value_correlations(spark: SparkSession, root: str) -> DataFrame:
    """How every numeric attribute goes with market value at each position, strongest first by ``rank``."""
    rows = roster.complete_rows(read_players(spark, root))
    named = [F.struct(F.lit(name).alias("attribute"), F.col(name).cast("double").alias("x")) for name in ATTRIBUTES]
    found = (
        rows.select("position", "value", F.inline(F.array(*named)))
        .groupBy("position", "attribute")
        .agg(F.count("x").alias("n"), stats.pearson("x", "value").alias("r"))
    )
    strongest_first = Window.partitionBy("position").orderBy(F.col("r").desc_nulls_last())
    return found.withColumn("rank", F.when(F.col("r").isNotNull(), F.rank().over(strongest_first)))


def position_rating(text: str) -> Column:
    """The sum of a rating such as ``77+2``; anything else gives null."""
    plain = F.when(F.col(text).rlike(POSITION_RATING), F.col(text))
    return F.split_part(plain, F.lit("+"), F.lit(1)).cast("int") + F.split_part(plain, F.lit("+"), F.lit(2)).cast("int")


def better_positions(spark: SparkSession, root: str) -> DataFrame:
    """Players rated higher at another position than at their own, and where they would do best."""
    ratings = F.array(
        *[F.struct(F.lit(name.upper()).alias("code"), position_rating(name).alias("rating")) for name in sorted(RATING_COLUMNS)]
    )

    def judged(places: Column) -> Column:
        own = F.filter(places, lambda place: place["code"] == F.col("position"))
        return F.struct(
            places.alias("ratings"),
            F.get(own, F.lit(0))["rating"].alias("own_rating"),
            F.array_max(places["rating"]).alias("best_rating"),
        )

    # Generated as a row, so that the texts are parsed once and not in every later expression.
    rated = read_players(spark, root).select(
        "row_index", "player_id", "position", F.inline(F.transform(F.array(ratings), judged))
    ).filter("best_rating > own_rating")
    best = F.filter("ratings", lambda place: place["rating"] == F.col("best_rating"))
    return rated.select(
        "row_index",
        "player_id",
        "position",
        "own_rating",
        "best_rating",
        F.transform(best, lambda place: place["code"]).alias("best_positions"),
        (F.col("best_rating") - F.col("own_rating")).alias("gain"),
    )


def attribute_rank_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes, market value included, rise and fall together over the whole roster, by rank."""
    rows = roster.complete_rows(read_players(spark, root))
    return rank_correlation.rank_correlations(rows, [*ATTRIBUTES, "value"])
