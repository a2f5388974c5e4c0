"""Data-quality reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_report(df: DataFrame, key: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Keys found in more than one row: ``rows`` and ``distinct_rows`` (over ``cols``).

    Each row is reduced to its key and a 128-bit hash of all its columns
    where it lies (nulls kept apart from empty text), so no wide row is ever
    shuffled. Equal digests are counted first, combined map-side, so a key that
    holds a third of the rows in copies is a few counts by then.
    """
    cols = list(cols or df.columns)
    if key not in cols:
        cols = [key, *cols]
    # Hashes pass over nulls, also those inside of nested values.
    nested = {name for name, kind in df.dtypes if kind.startswith(("array", "map", "struct"))}
    keep_nulls = {"ignoreNullFields": "false"}
    values = [F.to_json(name, keep_nulls) if name in nested else F.col(name) for name in cols]
    values += [F.isnull(name) for name in cols]
    digest = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
    return (
        df.filter(F.col(key).isNotNull()).select(key, digest.alias("_digest"))
        .groupBy(key, "_digest").agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .filter(F.col("rows") > 1)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: gaps, distinct values, extremes and the most frequent value.

    Columns: ``column_name``, ``nulls``, ``distinct_values`` (exact, nulls apart),
    ``min_value``, ``max_value``, ``top_value`` (of equally frequent ones the smallest) and
    ``top_rows``. Values are returned as text. Numbers compare as numbers, text by code
    point. A column without values has zeros and nulls.

    Rows are turned into one cell per column where they lie and counted by value,
    combined map-side, so frequent values cost no more than rare ones. Cells are plain
    text: the code Spark generates for wider cells of a wide table is too long for the
    JVM to compile, and then runs several times slower.
    """
    if unknown := {kind for _, kind in df.dtypes} - {"string", "tinyint", "smallint", "int", "bigint"}:
        raise ValueError(f"can't profile columns of type {', '.join(sorted(unknown))}")
    numbers = [name for name, kind in df.dtypes if kind != "string"]
    columns = numbers + [name for name, kind in df.dtypes if kind == "string"]
    cells = F.posexplode(F.array(*[F.col(name).cast("string") for name in columns])).alias("column", "text")
    counts = df.select(cells).groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("number", F.when(F.col("column") < len(numbers), F.col("text").try_cast("bigint")))
    value = F.when(F.col("text").isNotNull(), F.struct("number", "text"))
    first = F.when(F.col("text").isNotNull(), F.struct((-F.col("n")).alias("fewer"), "number", "text"))
    found = counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("text").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("text").alias("distinct_values"),
        F.min(value)["text"].alias("min_value"),
        F.max(value)["text"].alias("max_value"),
        F.min(first).alias("top"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "column int, column_name string")
    zero = F.lit(0).cast("long")
    return F.broadcast(names).join(found, "column", "left").select(
        "column_name",
        F.coalesce("nulls", zero).alias("nulls"),
        F.coalesce("distinct_values", zero).alias("distinct_values"),
        "min_value",
        "max_value",
        F.col("top.text").alias("top_value"),
        F.coalesce(-F.col("top.fewer"), zero).alias("top_rows"),
    )
