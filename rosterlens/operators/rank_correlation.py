"""Rank correlations of many columns over a whole table.

Ranks come from counts of equal values, added up range by range, so no task sees a
whole column. Each row's ranks are then multiplied with one another where the row
lies; a task sends one sum per pair of columns.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranks of columns with more distinct values are joined instead of sent to every task.
BROADCAST_VALUES = 10_000


def average_ranks(counts: DataFrame, group: str, value: str, n: str) -> DataFrame:
    """``counts`` (one row per ``group`` and ``value``) with ``rank``, the mean of the ranks that its ``n`` rows take up."""
    dealt = counts.repartitionByRange(group, value).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy(group, "_part").agg(F.sum(n).alias("_rows"))
    parts = parts.select(group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    lower = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum(n).over(lower), F.lit(0))
    ranked = dealt.withColumn("_ahead", ahead).join(parts, [group, "_part"])
    return ranked.withColumn("rank", F.col("_before") + F.col("_ahead") + (F.col(n) + 1) / 2).select(*counts.columns, "rank")


def value_counts(rows: DataFrame) -> DataFrame:
    """``column`` (by place), ``x`` and ``n``: how often each value occurs in each column of doubles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, values in enumerate(batch.columns):
                found, n = np.unique(values.to_numpy(), return_counts=True)
                yield pa.record_batch({"column": np.full(len(found), i, np.int32), "x": found, "n": n})

    return rows.mapInArrow(run, "column int, x double, n long").groupBy("column", "x").agg(F.sum("n").alias("n"))


def rank_correlations(rows: DataFrame, columns: Sequence[str], broadcast_values: int = BROADCAST_VALUES) -> DataFrame:
    """``attribute``, ``other_attribute`` and ``rho`` for every two of the numeric ``columns``, in alphabetical order.

    ``rho`` is the correlation of their ranks, equal values sharing the mean of theirs.
    It is null when either column is constant or there are fewer than two rows. Rows
    with a null in any of the columns are left out.
    """
    columns, spark = sorted(columns), rows.sparkSession
    rows = rows.dropna(subset=columns).select(*[F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(columns)])
    ranks = average_ranks(value_counts(rows), "column", "x", "n").checkpoint()
    sizes = {row["column"]: row for row in ranks.groupBy("column").agg(F.count("*").alias("values"), F.sum("n").alias("n")).collect()}
    n = sizes[0].n if sizes else 0
    wide = [i for i, row in sizes.items() if row["values"] > broadcast_values]
    for i in wide:
        own = ranks.filter(F.col("column") == i).select(F.col("x").alias(f"x{i}"), F.col("rank").alias(f"r{i}"))
        rows = rows.join(own, f"x{i}").drop(f"x{i}").withColumnRenamed(f"r{i}", f"x{i}")
    table = ranks.filter(~F.col("column").isin(wide)).select("column", "x", "rank").toArrow().sort_by([("column", "ascending"), ("x", "ascending")])
    column, x, rank = (table.column(name).to_numpy() for name in ("column", "x", "rank"))
    known = {i: (x[column == i], rank[column == i]) for i in set(column.tolist())}
    shared = spark.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = shared.value, np.zeros((len(columns), len(columns)))
        for batch in batches:
            ranks = np.empty((len(columns), batch.num_rows))
            for i in range(len(columns)):
                ranks[i] = batch.column(i).to_numpy()
                if i in known:
                    values, rank = known[i]
                    ranks[i] = rank[np.searchsorted(values, ranks[i])]
            ranks = (ranks - (n + 1) / 2) / n  # around 0, where sums lose least
            total += ranks @ ranks.T
        one, other = np.triu_indices(len(columns))
        yield pa.record_batch({"one": one, "other": other, "total": total[one, other]})

    ordered = rows.select(*[f"x{i}" for i in range(len(columns))])
    sums = ordered.mapInArrow(run, "one long, other long, total double").groupBy("one", "other").agg(F.sum("total").alias("total"))
    found = {(row.one, row.other): row.total for row in sums.collect()} if n > 1 else {}

    def rho(i: int, j: int) -> float | None:
        spread = (found.get((i, i), 0.0) * found.get((j, j), 0.0)) ** 0.5
        return max(-1.0, min(1.0, found[i, j] / spread)) if spread else None

    pairs = [(columns[i], columns[j], rho(i, j)) for i, j in combinations(range(len(columns)), 2)]
    return spark.createDataFrame(pairs, "attribute string, other_attribute string, rho double")
