"""Previous and next rows of a key in order of time, however many rows the key has.

Most keys are handled by an ordinary window. The time of keys with very many rows is
cut into ranges, each a window partition of its own, so they are spread over tasks.
The last row before each range and the first one after it are carried across its
borders.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 1_000_000


class Ranges(NamedTuple):
    """Keys whose rows are cut into ranges of time, and where."""

    keys: list
    cuts: list[float]


def moment(time: str) -> Column:
    """Microseconds since 1970 of a timestamp column; a null comes before all others."""
    return F.coalesce(F.unix_micros(time), F.lit(-(1 << 63)))


def busy_ranges(rows: DataFrame, key: str, time: str, most: int = RANGE_ROWS) -> Ranges:
    """Ranges of time that hold about ``most`` rows of the keys with more than that.

    There are at most as many such keys, and ranges, as ``most`` goes into the number of rows.
    """
    counts = rows.groupBy(key).count().filter(F.col("count") > most).collect()
    if not counts:
        return Ranges([], [])
    keys, n = [row[0] for row in counts], -(-sum(row[1] for row in counts) // most)
    busy = rows.filter(F.col(key).isin(keys)).select(moment(time).cast("double").alias("at"))
    cuts = busy.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n)
    return Ranges(keys, sorted(set(cuts)))


def with_range(rows: DataFrame, key: str, time: str, ranges: Ranges) -> DataFrame:
    """``rows`` with ``_at`` and the number of their range as ``_range``, 0 for keys that aren't cut."""
    splits = [-float("inf"), *ranges.cuts, float("inf")]
    number = Bucketizer(splits=splits, inputCol="_double", outputCol="_number")
    rows = number.transform(rows.withColumn("_at", moment(time)).withColumn("_double", F.col("_at").cast("double")))
    cut = F.when(F.col(key).isin(ranges.keys), F.col("_number")).otherwise(0.0)
    return rows.withColumn("_range", cut).drop("_double", "_number")


def with_neighbours(rows: DataFrame, key: str, time: str, columns: list[str], ranges: Ranges) -> DataFrame:
    """``rows`` with ``before`` and ``after``: ``columns`` of the key's previous and next row, null where there is none.

    Rows of a key must differ in ``time``, where a null comes first.
    """
    if not ranges.cuts:
        in_time = Window.partitionBy(key).orderBy(F.col(time).asc_nulls_first())
        row = F.struct(*columns)
        return rows.withColumns({"before": F.lag(row).over(in_time), "after": F.lead(row).over(in_time)})

    rows = with_range(rows, key, time, ranges).withColumns({"_row": F.struct(*columns), "_place": F.lit(0)})
    edges = rows.filter(F.col(key).isin(ranges.keys)).groupBy(key, "_range").agg(
        F.min_by("_row", "_at").alias("first"), F.max_by("_row", "_at").alias("last")
    )
    over_ranges = Window.partitionBy(key).orderBy("_range")
    edges = edges.withColumns({"next": F.lead("_range").over(over_ranges), "previous": F.lag("_range").over(over_ranges)})
    carried = F.array(
        F.struct(F.col("next").alias("_range"), F.lit(-1).alias("_place"), F.col("last").alias("_row")),
        F.struct(F.col("previous").alias("_range"), F.lit(1).alias("_place"), F.col("first").alias("_row")),
    )
    carried = edges.select(key, F.inline(carried)).filter("_range is not null")
    in_range = Window.partitionBy(key, "_range").orderBy("_place", "_at")
    placed = rows.unionByName(carried, allowMissingColumns=True).withColumns(
        {"before": F.lag("_row").over(in_range), "after": F.lead("_row").over(in_range)}
    )
    return placed.filter("_place = 0").drop("_at", "_range", "_row", "_place")
