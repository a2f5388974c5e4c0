"""How players develop: ageing, and who enters and leaves the best of a position.

Both read the history of every player's state. Each function takes a session and
the folder holding ``players`` and ``roster_updates``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.functions import money
from rosterlens.operators import ranking, timelines
from rosterlens.plans import roster
from rosterlens.plans.market import player_history


def changes_with_age(history: DataFrame) -> DataFrame:
    """Mean change of rating and market value from each age to the next, within players.

    A player's last state at an age counts. Only players seen at both ages make a pair,
    so who drops out doesn't change the curve. ``overall_total`` and ``value_total`` add up
    the changes since the start of an unbroken run of ages.
    """
    stated = history.select(
        "player_id", "age", "overall", money.parse_amount("value").alias("value"), timelines.moment("valid_from").alias("at")
    ).dropna()
    last = stated.groupBy("player_id", "age").agg(F.max(F.struct("at", "overall", "value")).alias("state"))
    by_age = Window.partitionBy("player_id").orderBy("age")  # a player has few ages
    later = F.lead(F.struct("age", "state")).over(by_age)
    pairs = last.withColumn("later", later).filter(F.col("later.age") == F.col("age") + 1)
    changes = pairs.groupBy("age").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg((F.col("later.state.overall") - F.col("state.overall")).cast("double")).alias("overall_change"),
        F.avg(F.col("later.state.value") - F.col("state.value")).alias("value_change"),
    )
    # One row per age from here on.
    changes = changes.withColumn("run", F.col("age") - F.row_number().over(Window.orderBy("age")))
    so_far = Window.partitionBy("run").orderBy("age")
    return changes.select(
        "age", "players", "overall_change", "value_change",
        F.sum("overall_change").over(so_far).alias("overall_total"),
        F.sum("value_change").over(so_far).alias("value_total"),
    )


def ageing_curve(spark: SparkSession, root: str) -> DataFrame:
    """How rating and market value change from one year of age to the next."""
    return changes_with_age(player_history(spark, root))


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.date]:
    """First days of all months from that of ``first`` to the one after ``last``."""
    days, day = [], first.date().replace(day=1)
    while not days or days[-1] <= last.date():
        days.append(day)
        day = (day + dt.timedelta(days=31)).replace(day=1)
    return days


def cohort_changes(history: DataFrame, n: int = roster.COHORT_N) -> DataFrame:
    """Who entered (``in``) and left (``out``) the ``n`` best of each position in every month, in UTC.

    The cohorts at the first instants of a month and of the next are compared; ties are
    kept. A cohort's ranks come from counts per rating, so no position gathers in one task.
    """
    schema = "month date, position string, player_id long, change string, overall int, rank int"
    first, last = history.agg(F.min(F.unix_seconds("valid_from")), F.max(F.unix_seconds("valid_from"))).first()
    if first is None:
        return history.sparkSession.createDataFrame([], schema)
    days = month_starts(*(dt.datetime.fromtimestamp(second, dt.UTC) for second in (first, last)))
    starts = [int(dt.datetime(day.year, day.month, 1, tzinfo=dt.UTC).timestamp()) for day in days]
    instants = F.array(*[F.struct(F.lit(i).alias("number"), F.timestamp_seconds(F.lit(s)).alias("at")) for i, s in enumerate(starts)])

    def valid(instant):
        begun = F.col("valid_from").isNull() | (F.col("valid_from") < instant["at"])
        return begun & (F.col("valid_to").isNull() | (F.col("valid_to") >= instant["at"]))

    states = history.filter("position is not null and overall is not null")
    states = states.select("player_id", "position", "overall", F.explode(F.filter(instants, valid)).alias("instant"))
    states = states.select("player_id", "overall", F.struct("instant.number", "position").alias("cohort"))
    best = ranking.rank_within(states, "cohort", "overall", n)
    # A member at an instant is new in the month before it or gone in the month after, unless in both cohorts.
    months = F.array(
        F.struct((F.col("cohort.number") - 1).alias("number"), F.lit("in").alias("change")),
        F.struct(F.col("cohort.number").alias("number"), F.lit("out").alias("change")),
    )
    sides = best.select("player_id", "cohort.position", "overall", "rank", F.inline(months))
    sides = sides.filter(F.col("number").between(0, len(days) - 2))
    changed = sides.groupBy("number", "position", "player_id").agg(
        F.count(F.lit(1)).alias("cohorts"), F.first(F.struct("change", "overall", "rank")).alias("one")
    )
    month = F.element_at(F.array(*map(F.lit, days)), F.col("number") + 1)
    return changed.filter("cohorts = 1").select(month.alias("month"), "position", "player_id", "one.*")


def top_cohort_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Who entered and left the ten best players of each position in every month."""
    return cohort_changes(player_history(spark, root))
