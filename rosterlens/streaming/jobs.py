"""Roster jobs that keep their results current while files arrive.

Each job reads its table as a file stream with the declared schema and
keeps progress (and any running state) in a checkpoint under its output
folder, so a stopped job resumes where it left off: no input row is lost
or counted twice. Results are published as committed tables:

* ``normalize_values`` appends parsed rows through the parquet file sink,
  whose commit log makes every row appear exactly once;
* ``age_profile`` keeps running per-age aggregates in the state store and
  publishes the whole per-age table after each batch;
* ``latest_values`` keeps each player's latest update (by scrape time, so
  late arrivals still win) in the state store and upserts the changed
  players into a merge-on-read table (a log of changes per batch,
  compacted into snapshots);
* ``top_ranked`` merges each batch into the current cohorts. A row that
  falls out of its position's top ten can never come back (ranks only
  grow as rows arrive), so the published cohorts plus the new rows always
  contain the next cohorts, with exact ranks.

Published tables are versioned by batch id: replaying a batch after a
failure finds its version finished and skips it, so ``foreachBatch`` stays
idempotent.

Every job comes in three parts: ``<job>_writer`` builds the configured
stream writer, :func:`start` launches it (until the input available now is
processed, or continuously with a processing-time trigger), and
``read_<job>`` reads the published result at any time. ``run_<job>`` does
the first two with ``availableNow`` and returns the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql import functions as F

from rosterlens.functions import money
from rosterlens.plans import roster
from rosterlens.sources import tables
from rosterlens.sources.readers import stream_players, stream_roster_updates, table_path


def start(writer: DataStreamWriter, out: str, interval: str | None = None) -> StreamingQuery:
    """Start a job's stream with its checkpoint in ``out/_checkpoint``.

    With no ``interval`` the query processes what is available now and
    returns once it has stopped; otherwise it keeps running, triggering
    every ``interval`` (for example ``"1 minute"``), and the caller owns the
    returned query.
    """
    writer = writer.option("checkpointLocation", f"{out}/_checkpoint")
    if interval is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=interval).start()
    return query


def eligible_rows(players: DataFrame) -> DataFrame:
    """Rows that survive preparation, judged row by row: value parses, no null among the nine."""
    return roster.complete_rows(roster.drop_unused(players))


def _latest_or_empty(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    found = tables.read_latest(spark, table_dir)
    return found if found is not None else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- parsed rows


NORMALIZED_SCHEMA = (
    "player_id bigint, name string, age int, nationality string, overall int, potential int, "
    "club string, value double, position string"
)


def normalize_values_writer(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Players from ``source`` with value parsed, appended to ``out/data``."""
    parsed = roster.normalize_values(roster.drop_unused(stream_players(spark, source, max_files_per_trigger)))
    return parsed.writeStream.format("parquet").option("path", f"{out}/data").outputMode("append")


def read_normalize_values(spark: SparkSession, out: str) -> DataFrame:
    """Rows the file sink has committed (its log hides files of unfinished batches)."""
    if not tables.exists(spark, f"{out}/data/_spark_metadata"):
        return spark.createDataFrame([], NORMALIZED_SCHEMA)
    return spark.read.parquet(f"{out}/data")


def run_normalize_values(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the player files available now; return every parsed row so far."""
    start(normalize_values_writer(spark, source, out, max_files_per_trigger), out)
    return read_normalize_values(spark, out)


def stream_normalize_values(spark: SparkSession, root: str) -> DataFrame:
    """Parse roster value text into euros continuously as roster files arrive."""
    return run_normalize_values(spark, root, tables.job_dir(spark, "stream_normalize_values", table_path(root, "players")))


# ---------------------------------------------------------------- running per-age aggregates


AGE_PROFILE_SCHEMA = "age int, players bigint, avg_value double, avg_overall double"


def _publisher(table_dir: str) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        tables.commit_table(batch.sparkSession, lambda: batch, table_dir, f"{batch_id:020d}")

    return publish


def age_profile_writer(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataStreamWriter:
    """Running players / mean value / mean rating per age, the full table published per batch."""
    profile = roster.age_profile(eligible_rows(stream_players(spark, source, max_files_per_trigger)))
    return profile.writeStream.outputMode("complete").foreachBatch(_publisher(f"{out}/table"))


def read_age_profile(spark: SparkSession, out: str) -> DataFrame:
    """The per-age table published after the latest batch."""
    return _latest_or_empty(spark, f"{out}/table", AGE_PROFILE_SCHEMA)


def run_age_profile(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the player files available now; return the per-age table."""
    start(age_profile_writer(spark, source, out, max_files_per_trigger), out)
    return read_age_profile(spark, out)


def stream_age_profile(spark: SparkSession, root: str) -> DataFrame:
    """Running player count, mean value and mean rating per age while roster files stream in."""
    return run_age_profile(spark, root, tables.job_dir(spark, "stream_age_profile", table_path(root, "players")))


# ---------------------------------------------------------------- latest value per player


LATEST_VALUES_SCHEMA = "player_id bigint, update_id bigint, scraped_at timestamp, value string, value_eur double"
LATEST_VALUES_COLUMNS = ["player_id", "update_id", "scraped_at", "value", "value_eur"]
COMPACT_EVERY = 20


def read_upserted(
    spark: SparkSession,
    table_dir: str,
    key: str,
    columns: list[str],
    schema: str,
    keep_batch: bool = False,
) -> DataFrame:
    """The current rows of a merge-on-read table: one row per key, its latest change.

    The table is a snapshot (``snapshot/<batch>``) plus a log of changed rows
    per batch (``log/<batch>``), each row tagged with its ``batch_id``. The
    current row of a key is the one from the greatest batch; picking it is
    an aggregate combined map-side, so a busy key costs no more than others.
    """
    parts = []
    snap = tables.latest_version(spark, f"{table_dir}/snapshot")
    since = ""
    if snap is not None:
        since = snap[0]
        parts.append(snap[1])
    logs = tables.committed_versions(spark, f"{table_dir}/log")
    parts += [path for version, path in sorted(logs.items()) if version > since]
    if not parts:
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(*parts)
    rest = [c for c in columns if c not in (key, "batch_id")]
    out = ["batch_id", *rest] if keep_batch else rest
    return (
        changes.groupBy(key)
        .agg(F.max(F.struct("batch_id", *rest)).alias("_w"))
        .select(key, *[F.col(f"_w.{c}").alias(c) for c in out])
    )


def _upserter(table_dir: str, compact_every: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink appending each batch's changed players to the table's log.

    Every ``compact_every`` batches the current rows are written as a new
    snapshot, so readers scan the snapshot plus a bounded tail of the log
    and no batch ever rewrites the whole table.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        version = f"{batch_id:020d}"
        rows = changed.select(
            "player_id",
            F.lit(batch_id).cast("long").alias("batch_id"),
            F.col("w.update_id").alias("update_id"),
            F.col("w.scraped_at").alias("scraped_at"),
            F.col("w.value").alias("value"),
            money.parse_amount(F.col("w.value"), keep_plain=True).alias("value_eur"),
        )
        tables.commit_table(spark, lambda: rows, f"{table_dir}/log", version)
        if (batch_id + 1) % compact_every == 0:
            tables.commit_table(
                spark,
                lambda: read_upserted(
                    spark, table_dir, "player_id", LATEST_VALUES_COLUMNS, LATEST_VALUES_SCHEMA, keep_batch=True
                ),
                f"{table_dir}/snapshot",
                version,
            )

    return upsert


def latest_values_writer(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataStreamWriter:
    """Each player's latest update by scrape time, upserted into a merge-on-read table.

    The running maximum of ``(scraped_at, update_id)`` per player lives in
    the state store, so a late update wins exactly when it was scraped
    later, and a repeated delivery changes nothing. Each batch emits only
    the players whose maximum changed.
    """
    updates = stream_roster_updates(spark, source, max_files_per_trigger)
    latest = updates.groupBy("player_id").agg(F.max(F.struct("scraped_at", "update_id", "value")).alias("w"))
    return latest.writeStream.outputMode("update").foreachBatch(_upserter(f"{out}/table", compact_every))


def read_latest_values(spark: SparkSession, out: str) -> DataFrame:
    """Each player's latest update and its value in euros, as upserted so far."""
    return read_upserted(spark, f"{out}/table", "player_id", LATEST_VALUES_COLUMNS, LATEST_VALUES_SCHEMA)


def run_latest_values(
    spark: SparkSession,
    source: str,
    out: str,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Process the update files available now; return each player's latest value."""
    start(latest_values_writer(spark, source, out, max_files_per_trigger, compact_every), out)
    return read_latest_values(spark, out)


def stream_latest_values(spark: SparkSession, root: str) -> DataFrame:
    """Each player's latest market value, kept current while updates stream in, late ones included."""
    return run_latest_values(
        spark, root, tables.job_dir(spark, "stream_latest_values", table_path(root, "roster_updates"))
    )


# ---------------------------------------------------------------- top cohort per position


STREAM_COHORT_COLUMNS = roster.KEPT_COLUMNS + ["rank"]
STREAM_COHORT_SCHEMA = (
    "player_id bigint, name string, age int, nationality string, overall int, potential int, "
    "club string, value double, position string, rank int"
)


def _cohort_merger(table_dir: str, n: int) -> Callable[[DataFrame, int], None]:
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = f"{batch_id:020d}"
        if tables.committed_attempt(spark, table_dir, version) is not None:
            return
        found = tables.latest_version(spark, table_dir)
        # The rank reads its input twice (counts, then rows): keep the batch
        # for the length of the merge instead of re-reading its files.
        rows = batch.select(*roster.KEPT_COLUMNS).persist()
        try:
            candidates = rows
            if found is not None:
                candidates = spark.read.parquet(found[1]).select(*roster.KEPT_COLUMNS).unionByName(rows)
            tables.write_version(roster.top_ranked(candidates, n).select(*STREAM_COHORT_COLUMNS), table_dir, version)
        finally:
            rows.unpersist()

    return merge


def top_ranked_writer(
    spark: SparkSession, source: str, out: str, n: int = roster.COHORT_N, max_files_per_trigger: int | None = None
) -> DataStreamWriter:
    """Each position's top ``n`` (ties kept), merged batch by batch into a versioned table."""
    rows = eligible_rows(stream_players(spark, source, max_files_per_trigger))
    return rows.writeStream.outputMode("append").foreachBatch(_cohort_merger(f"{out}/table", n))


def read_top_ranked(spark: SparkSession, out: str) -> DataFrame:
    """The cohorts published after the latest batch."""
    return _latest_or_empty(spark, f"{out}/table", STREAM_COHORT_SCHEMA)


def run_top_ranked(
    spark: SparkSession, source: str, out: str, n: int = roster.COHORT_N, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process the player files available now; return each position's current cohort."""
    start(top_ranked_writer(spark, source, out, n, max_files_per_trigger), out)
    return read_top_ranked(spark, out)


def stream_top_ranked_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Each position's top-ten cohort, ties kept, current while roster files stream in."""
    return run_top_ranked(
        spark, root, tables.job_dir(spark, "stream_top_ranked_by_position", table_path(root, "players"))
    )
