"""The current roster, kept up to date delivery by delivery.

The roster table starts from ``players`` and takes in one delivery of updates at a
time (see :mod:`rosterlens.sources.keyed_table`): only the delivery itself and the
buckets of the players in it are read, never earlier deliveries, and only the rows of
these players are written. Each row remembers the last delivery that concerned its
player and what came of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.operators import updates
from rosterlens.plans.jobs import CURRENT_COLUMNS, UPDATED_COLUMNS
from rosterlens.sources import keyed_table, tables
from rosterlens.sources.readers import read_players, read_roster_updates, table_path
from rosterlens.sources.schemas import PLAYERS_SCHEMA

BASE_COLUMNS = ["name", "nationality"]
ROSTER_SCHEMA = T.StructType(
    [PLAYERS_SCHEMA[name] for name in ["player_id", *BASE_COLUMNS, *UPDATED_COLUMNS]]
    + [T.StructField("last_update_id", T.LongType()), T.StructField("last_scraped_at", T.TimestampType())]
    + [T.StructField("delivery", T.StringType()), T.StructField("outcome", T.StringType())]
)
LOG_SCHEMA = "delivery string, updates long, inserted long, updated long, outdated long"


def start_roster(players: DataFrame, table_dir: str, buckets: int | None = None) -> None:
    """Begin a roster table with each player's row of the greatest ``row_index``."""
    base = updates.latest_per_key(
        players.select("player_id", "row_index", *BASE_COLUMNS, *UPDATED_COLUMNS), "player_id", ["row_index"]
    )
    missing = [F.lit(None).cast(field.dataType).alias(field.name) for field in ROSTER_SCHEMA[-4:]]
    keyed_table.create(base.select("player_id", *BASE_COLUMNS, *UPDATED_COLUMNS, *missing), table_dir, "player_id", buckets)


def current_roster(spark: SparkSession, table_dir: str) -> DataFrame:
    """The state of every player after all deliveries merged so far."""
    return keyed_table.read(spark, table_dir, "player_id", ROSTER_SCHEMA).select(*CURRENT_COLUMNS)


def _combined(roster: DataFrame, delivered: DataFrame, delivery: str) -> DataFrame:
    """``roster`` with each player's latest update in the delivery, unless the roster has a later one."""
    latest = updates.latest_per_key(delivered, "player_id", ["scraped_at", "update_id"])
    new = latest.select("player_id", F.struct("scraped_at", "update_id").alias("stamp"), F.struct(*UPDATED_COLUMNS).alias("new"))
    old = roster.withColumn("present", F.lit(True))
    both = old.join(new, "player_id", "full_outer")
    known = F.struct(F.col("last_scraped_at").alias("scraped_at"), F.col("last_update_id").alias("update_id"))
    later = F.col("stamp").isNotNull() & (F.col("last_scraped_at").isNull() | (F.col("stamp") > known))
    outcome = F.when(F.col("present").isNull(), "inserted").when(later, "updated").otherwise("outdated")
    concerned = F.col("stamp").isNotNull()
    return both.select(
        "player_id",
        *BASE_COLUMNS,
        *[F.when(later, F.col(f"new.{name}")).otherwise(F.col(name)).alias(name) for name in UPDATED_COLUMNS],
        F.when(later, F.col("stamp.update_id")).otherwise(F.col("last_update_id")).alias("last_update_id"),
        F.when(later, F.col("stamp.scraped_at")).otherwise(F.col("last_scraped_at")).alias("last_scraped_at"),
        F.when(concerned, F.lit(delivery)).otherwise(F.col("delivery")).alias("delivery"),
        F.when(concerned, outcome).otherwise(F.col("outcome")).alias("outcome"),
    )


def merge_delivery(delivered: DataFrame, table_dir: str, delivery: str) -> None:
    """Merge one delivery of roster updates into the table and log what it did.

    Of a player's updates the one scraped last counts, then the one with the greatest
    id. Merging a delivery again changes nothing. A stopped merge leaves the table as
    it was, apart from files that no version refers to.
    """
    spark = delivered.sparkSession

    def combine(roster: DataFrame, changes: DataFrame) -> DataFrame:
        return _combined(roster, changes, delivery)

    touched = keyed_table.merge(delivered, table_dir, "player_id", delivery, ROSTER_SCHEMA, combine)
    if touched is None and tables.committed_attempt(spark, f"{table_dir}/log", delivery):
        return
    if touched is None:  # an earlier run stopped between the merge and its log
        touched = keyed_table.read(spark, table_dir, "player_id", ROSTER_SCHEMA)

    def log() -> DataFrame:
        outcomes = touched.filter(F.col("delivery") == delivery).agg(
            *[F.count_if(F.col("outcome") == name).alias(name) for name in ("inserted", "updated", "outdated")]
        )
        n_updates = delivered.select("update_id").distinct().count()
        return outcomes.select(F.lit(delivery).alias("delivery"), F.lit(n_updates).cast("long").alias("updates"), *outcomes.columns)

    tables.commit_table(spark, log, f"{table_dir}/log", delivery)


def delivery_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per merged delivery: its updates, and how many players they added, changed or came too late for."""
    logs = sorted(tables.committed_versions(spark, f"{table_dir}/log").values())
    return spark.read.schema(LOG_SCHEMA).parquet(*logs) if logs else spark.createDataFrame([], LOG_SCHEMA)


def monthly_deliveries(roster_updates: DataFrame) -> dict[str, DataFrame]:
    """Updates by the calendar month (in UTC) in which they arrived: ``{first day: updates}``, in order.

    Each is a range of ``received_at`` that reaches the scan, so files and row groups of
    other months are skipped.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    months = sorted(row[0] for row in roster_updates.select(F.trunc(day, "month")).distinct().collect())

    def second(day: dt.date) -> int:
        return int(dt.datetime(day.year, day.month, 1, tzinfo=dt.UTC).timestamp())

    def within(first: dt.date) -> DataFrame:
        after = (first + dt.timedelta(days=31)).replace(day=1)
        received = F.col("received_at")
        start, end = (F.timestamp_seconds(F.lit(second(day))) for day in (first, after))
        return roster_updates.filter((received >= start) & (received < end))

    return {month.isoformat(): within(month) for month in months}


def merged_roster(spark: SparkSession, root: str) -> str:
    """Folder of the roster table of ``root`` with every monthly delivery merged; done ones are skipped."""
    inputs = [table_path(root, "players"), table_path(root, "roster_updates")]
    version = tables.fingerprint(spark, inputs, "merged_roster")
    table_dir = f"{tables.job_dir(spark, 'merged_roster', *inputs)}/{version}"
    start_roster(read_players(spark, root), table_dir)
    for month, delivered in monthly_deliveries(read_roster_updates(spark, root)).items():
        merge_delivery(delivered, table_dir, month)
    keyed_table.compact(spark, table_dir, "player_id", ROSTER_SCHEMA)
    return table_dir


def merge_update_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Keep the roster current month by month; what each delivery added, changed or brought too late."""
    log = delivery_log(spark, merged_roster(spark, root))
    return log.withColumn("delivery", F.to_date("delivery"))
