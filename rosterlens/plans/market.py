"""The transfer market: player histories, transfers, value trends and fair prices.

Each function takes a session and the folder holding the tables. Histories
and transfers are written as committed tables in the shared folder and
returned read back (see :mod:`rosterlens.sources.tables`).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.functions import money
from rosterlens.operators import timelines
from rosterlens.plans import roster
from rosterlens.plans.jobs import UPDATED_COLUMNS
from rosterlens.sources import tables
from rosterlens.sources.readers import read_players, read_roster_updates, table_path

HISTORY_COLUMNS = ["player_id", "valid_from", "valid_to", *UPDATED_COLUMNS]
PRICE_FEATURES = ["overall", "age", "potential"]
# One player for each of these positions makes an eleven.
ELEVEN = ["GK", "LB", "LCB", "RCB", "RB", "LCM", "CM", "RCM", "LW", "ST", "RW"]


def first_states(players: DataFrame) -> DataFrame:
    """``(player_id, state)``: each player's row with the greatest ``row_index``.

    Of different rows with that index the first by the state's columns counts, nulls last.
    """
    nulls_last = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in UPDATED_COLUMNS]
    first = players.groupBy("player_id").agg(F.min(F.struct((-F.col("row_index")).alias("age_of_row"), *nulls_last)).alias("row"))
    return first.select("player_id", F.struct(*[F.col(f"row.{c}.value").alias(c) for c in UPDATED_COLUMNS]).alias("state"))


def periods(players: DataFrame, updates: DataFrame, most: int = timelines.RANGE_ROWS) -> DataFrame:
    """Every player's states in order of time, equal successive ones as one period.

    The roster row comes first and is valid from null; each update then replaces
    the whole state, nulls included. Of updates scraped at the same time the
    one with the greatest id counts, so repeated deliveries change nothing. Players
    with more than ``most`` updates are spread over several tasks.
    """
    ranges = timelines.busy_ranges(updates, "player_id", "scraped_at", most)
    stated = updates.groupBy("player_id", "scraped_at").agg(
        F.max(F.struct("update_id", F.struct(*UPDATED_COLUMNS).alias("state"))).alias("last")
    )
    states = (
        first_states(players)
        .select("player_id", F.lit(None).cast("timestamp").alias("valid_from"), "state")
        .unionAll(stated.select("player_id", "scraped_at", "last.state"))
    )
    states = timelines.with_neighbours(states, "player_id", "valid_from", ["state"], ranges)
    changes = states.filter(~F.col("state").eqNullSafe(F.col("before.state"))).select("player_id", "valid_from", "state")
    changes = timelines.with_neighbours(changes, "player_id", "valid_from", ["valid_from"], ranges)
    return changes.select("player_id", "valid_from", F.col("after.valid_from").alias("valid_to"), "state.*")


def _committed(spark: SparkSession, root: str, job: str, build) -> DataFrame:
    inputs = [table_path(root, "players"), table_path(root, "roster_updates")]
    version = tables.fingerprint(spark, inputs, job)
    return tables.commit_table(spark, build, tables.job_dir(spark, job, *inputs), version)[0]


def player_history(spark: SparkSession, root: str) -> DataFrame:
    """The state of every player over time, one row per period; writes the history table."""
    return _committed(
        spark, root, "player_history", lambda: periods(read_players(spark, root), read_roster_updates(spark, root))
    )


def transfers(history: DataFrame, most: int = timelines.RANGE_ROWS) -> DataFrame:
    """``(player_id, at, from_club, to_club, amount)``: periods whose club differs from the one before.

    A null club is none. The amount is the market value stated with the
    transfer, in euros, or null.
    """
    ranges = timelines.busy_ranges(history, "player_id", "valid_from", most)
    moved = timelines.with_neighbours(history, "player_id", "valid_from", ["club"], ranges).filter(
        F.col("before").isNotNull() & ~F.col("before.club").eqNullSafe(F.col("club"))
    )
    return moved.select(
        "player_id",
        F.col("valid_from").alias("at"),
        F.col("before.club").alias("from_club"),
        F.col("club").alias("to_club"),
        money.parse_amount("value", keep_plain=True).alias("amount"),
    )


def transfer_balance_by_club(spark: SparkSession, root: str) -> DataFrame:
    """Players and market value that each club gained and lost; writes the list of transfers."""
    moves = _committed(spark, root, "transfers", lambda: transfers(player_history(spark, root)))

    def side(club: str, arrives: bool) -> Column:
        return F.struct(F.col(club).alias("club"), F.lit(arrives).alias("arrives"), "amount")

    sides = moves.select(F.inline(F.array(side("to_club", True), side("from_club", False)))).filter("club is not null")
    total = lambda member: F.coalesce(F.sum(F.when(member, F.col("amount"))), F.lit(0.0))
    arrives = F.col("arrives")
    return sides.groupBy("club").agg(
        F.count_if(arrives).alias("arrivals"),
        F.count_if(~arrives).alias("departures"),
        total(arrives).alias("value_in"),
        total(~arrives).alias("value_out"),
    )


def value_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean market value and rating per month (in UTC) and position.

    A player counts once a month, with the last update scraped in it; without
    an amount, rating or position there, not at all.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("scraped_at") / 86400).cast("int"))
    updates = read_roster_updates(spark, root).withColumn("month", F.trunc(day, "month").cast("date"))
    last = updates.groupBy("player_id", "month").agg(
        F.max(F.struct("scraped_at", "update_id", "value", "overall", "position")).alias("last")
    )
    stated = last.select("month", "last.position", "last.overall", money.parse_amount("last.value").alias("value"))
    return stated.dropna().groupBy("month", "position").agg(
        F.count("*").alias("players"),
        F.avg("value").alias("avg_value"),
        F.avg(F.col("overall").cast("double")).alias("avg_overall"),
    )


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return roster.complete_rows(roster.drop_unused(read_players(spark, root))).filter("value > 0")


def fitted_logarithm(rows: DataFrame, target: str, features: list[str]) -> Column:
    """The least-squares estimate of ln(``target``) from ``features`` over all ``rows``.

    One aggregate gathers means and covariances. Where features are constant or
    depend on each other, the smallest coefficients that fit best are taken.
    """
    names = [*features, "target"]
    columns = {name: F.col(name).cast("double") for name in features} | {"target": F.ln(target)}
    pairs = [(one, other) for i, one in enumerate(names) for other in names[i:]]
    row = rows.agg(
        *[F.avg(columns[name]).alias(name) for name in names],
        *[F.covar_pop(columns[one], columns[other]).alias(f"{one}*{other}") for one, other in pairs],
    ).first()
    if row["target"] is None:
        return F.lit(None).cast("double")
    spread = np.zeros((len(names), len(names)))
    for one, other in pairs:
        i, j = names.index(one), names.index(other)
        spread[i, j] = spread[j, i] = row[f"{one}*{other}"]
    spread[np.abs(spread) < 1e-20] = 0  # rounding, where a feature is constant
    slopes = np.linalg.pinv(spread[:-1, :-1], rcond=1e-13, hermitian=True) @ spread[:-1, -1]
    estimate = F.lit(row["target"])
    for name, slope in zip(features, slopes.tolist(), strict=True):
        estimate = estimate + F.lit(slope) * (columns[name] - F.lit(row[name]))
    return estimate


def expected_value_by_player(spark: SparkSession, root: str) -> DataFrame:
    """What each player should cost by rating, age and potential, and the price relative to that."""
    rows = _priced(spark, root)
    expected = F.exp(fitted_logarithm(rows, "value", PRICE_FEATURES))
    return rows.select("player_id", "position", "value", expected.alias("expected_value")).withColumn(
        "price_ratio", F.col("value") / F.col("expected_value")
    )


def cheapest_elevens(rows: DataFrame) -> list[tuple[int, float, list[int]]]:
    """``(strength, cost, player ids)`` of every eleven that is cheaper than all stronger ones.

    Spark finds the cheapest player of each position and rating. These few
    rows, at most one for each rating on the scale, are then combined position
    by position, keeping the cheapest way to each total.
    """
    cheapest = rows.filter(F.col("position").isin(ELEVEN)).groupBy("position", "overall").agg(
        F.min(F.struct("value", "player_id")).alias("offer")
    )
    offers = defaultdict(list)
    for row in cheapest.collect():
        offers[row.position].append((row.overall, row.offer.value, row.offer.player_id))
    best = {0: (0.0, [])}
    for position in ELEVEN:
        longer = {}
        for strength, (cost, ids) in best.items():
            for overall, value, player in offers[position]:
                total = strength + overall
                if total not in longer or cost + value < longer[total][0]:
                    longer[total] = (cost + value, [*ids, player])
        best = longer
    worth, least = [], float("inf")
    for strength, (cost, ids) in sorted(best.items(), reverse=True):
        if cost < least:
            worth.append((strength, cost, ids))
            least = cost
    return worth


def cheapest_eleven_by_strength(spark: SparkSession, root: str) -> DataFrame:
    """The least total market value for each total rating worth paying for, and who to buy."""
    return spark.createDataFrame(
        cheapest_elevens(_priced(spark, root)), "total_overall int, total_value double, player_ids array<bigint>"
    )
