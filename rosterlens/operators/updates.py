"""Change records: dedupe deliveries, pick the latest per key, apply to a base.

Picking the latest row of a key is a ``max`` over a struct whose first
fields are the ordering columns, so it runs as a hash aggregate with
partial aggregation before the shuffle: a key with very many updates is
reduced on every map task, never gathered into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies, so any one serves."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` tuple, all columns as stored."""
    rest = [c for c in df.columns if c not in (key, *order)]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("_w"))
        .select(F.col(key), *[F.col(f"_w.{c}").alias(c) for c in (*order, *rest)])
        .select(*df.columns)
    )


def apply_latest(
    base: DataFrame,
    latest: DataFrame,
    key: str,
    updated: Sequence[str],
    base_only: Sequence[str],
    stamp: dict[str, str],
) -> DataFrame:
    """Merge one latest change per key into one base row per key (full outer).

    A key with a change takes every ``updated`` column from it, nulls
    included, plus the ``stamp`` columns ``{out: change column}``; a key
    without one keeps its base values and null stamps. ``base_only``
    columns always come from the base (null for keys only in changes).
    Both inputs have one row per key and are already hash-partitioned on it
    by their aggregates, so the join adds no shuffle of its own.
    """
    b = base.select(key, *[F.col(c).alias(f"_b_{c}") for c in (*base_only, *updated)])
    u = latest.select(
        key,
        F.lit(True).alias("_has"),
        *[F.col(c).alias(f"_u_{c}") for c in updated],
        *[F.col(src).alias(f"_s_{out}") for out, src in stamp.items()],
    )
    j = b.join(u, key, "full_outer")
    has = F.coalesce(F.col("_has"), F.lit(False))
    cols = [F.col(key)]
    cols += [F.col(f"_b_{c}").alias(c) for c in base_only]
    cols += [F.when(has, F.col(f"_u_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in updated]
    cols += [F.col(f"_s_{out}").alias(out) for out in stamp]
    return j.select(*cols)
