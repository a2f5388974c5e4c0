"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is shipped to every task instead of shuffled.
BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` provably has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the table turns out to be large; a large side falls back to the
    shuffle join Spark plans on its own.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def unmatched_reason(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    lookup_col: str,
    keep: list[str],
) -> DataFrame:
    """Rows whose ``col`` is null (``missing``) or equals no ``lookup_col`` exactly (``unknown``)."""
    known = bounded_broadcast(lookup.select(F.col(lookup_col).alias("_known")).distinct())
    joined = df.join(known, F.col(col) == F.col("_known"), "left")
    reason = F.when(F.col(col).isNull(), F.lit("missing")).when(F.col("_known").isNull(), F.lit("unknown"))
    return joined.select(*keep, reason.alias("reason")).filter(F.col("reason").isNotNull())


def matched_rows(df: DataFrame, col: str, lookup: DataFrame, lookup_col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` equals some ``lookup_col`` exactly, unchanged."""
    known = bounded_broadcast(lookup.select(F.col(lookup_col).alias("_known")).distinct())
    return df.join(known, F.col(col) == F.col("_known"), "left_semi")
