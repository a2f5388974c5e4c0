"""Per-group ranking with ties, cohort means and ordered previews.

A row's rank is 1 plus the number of rows of its group strictly ahead of
it; rows with ``rank <= n`` are kept, so ties are never cut: every row tied
at the cut-off stays and a cohort can exceed ``n`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlens.operators import lookup

# Quantile sketches are right to one part in so many of a group's rows.
SKETCH_ACCURACY = 100_000


def rank_within(
    df: DataFrame,
    group: str,
    order: str,
    n: int = 10,
    descending: bool = True,
    rank_col: str = "rank",
    method: str = "counts",
    keep_all: bool = False,
) -> DataFrame:
    """All columns plus ``rank`` (1 + rows of the group strictly ahead), keeping ``rank <= n``.

    With ``keep_all`` (counts plan only) every row is kept and ``rank`` is
    null beyond ``n``, which flags cohort membership without a second pass.

    Nulls in ``order`` sort last in both directions; groups compare exactly
    (a null group is a group). Two plans give the same rows:

    * ``"window"``: ``rank() <= n`` over a window, planned with a
      ``WindowGroupLimit`` before and after the shuffle. One scan; but all
      rows tied at the top of a group meet in one task.
    * ``"counts"`` (default): count rows per (group, value) with map-side
      combining, keep each group's first ``n`` distinct values, turn the
      counts into exact ranks, and join that small cut back to the rows
      (broadcast after a size check). No row is shuffled, so a group with
      a third of the table, or a million rows tied at the top, costs no
      more than any other. One more scan than ``"window"``.
    """
    key = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    if method == "window":
        w = Window.partitionBy(group).orderBy(key)
        return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= n)
    if method != "counts":
        raise ValueError(f"unknown rank method {method!r}")
    join = _cut_join(df, group, order)
    if keep_all:
        join["how"] = "left"
    return df.join(rank_cut(df, group, order, n, descending, rank_col), **join).drop("_g", "_o")


def _value_counts(df: DataFrame, group: str, order: str) -> DataFrame:
    """``(_g, _o, _n)``: rows per (group, value), combined map-side."""
    return df.groupBy(F.col(group).alias("_g"), F.col(order).alias("_o")).agg(F.count(F.lit(1)).alias("_n"))


def _cut_from_counts(counts: DataFrame, n: int, descending: bool, rank_col: str) -> DataFrame:
    """``(_g, _o, rank)`` for every value whose rank is at most ``n``.

    At most ``n`` rows per group: the rank of the k-th distinct value is at
    least k, so only the first ``n`` distinct values (a group-limited
    ``dense_rank``) can qualify.
    """
    key = F.col("_o").desc_nulls_last() if descending else F.col("_o").asc_nulls_last()
    w = Window.partitionBy("_g").orderBy(key)
    first_values = counts.withColumn("_d", F.dense_rank().over(w)).filter(F.col("_d") <= n)
    ahead = F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1))
    return (
        first_values.withColumn(rank_col, (F.coalesce(ahead, F.lit(0)) + 1).cast("int"))
        .filter(F.col(rank_col) <= n)
        .select("_g", "_o", rank_col)
    )


def rank_cut(
    df: DataFrame, group: str, order: str, n: int = 10, descending: bool = True, rank_col: str = "rank"
) -> DataFrame:
    """``(_g, _o, rank)``: every (group, value) whose rank is at most ``n``.

    Checkpointed so the size check and the join read it once, and broadcast
    when it has at most ``lookup.BROADCAST_MAX_ROWS`` rows.
    """
    cut = _cut_from_counts(_value_counts(df, group, order), n, descending, rank_col)
    return lookup.bounded_broadcast(cut.checkpoint())


def _cut_join(df: DataFrame, group: str, order: str) -> dict:
    cond = df[group].eqNullSafe(F.col("_g")) & df[order].eqNullSafe(F.col("_o"))
    return {"on": cond, "how": "inner"}


def rank_both_within(
    df: DataFrame,
    group: str,
    order: str,
    n: int = 10,
    top_col: str = "top_rank",
    bottom_col: str = "bottom_rank",
) -> DataFrame:
    """Rows in the first ``n`` of their group from either end, with both ranks.

    ``top_col`` is the rank from the highest value (null when beyond ``n``),
    ``bottom_col`` the rank from the lowest; a row in both cohorts carries
    both. Both cuts come from one table of counts per (group, value), so the
    input is read twice in all (counts, then rows) instead of four times.
    """
    counts = _value_counts(df, group, order).checkpoint()
    top = _cut_from_counts(counts, n, True, top_col).withColumnsRenamed({"_g": "_tg", "_o": "_to"})
    bottom = _cut_from_counts(counts, n, False, bottom_col).withColumnsRenamed({"_g": "_bg", "_o": "_bo"})
    same = F.col("_tg").eqNullSafe(F.col("_bg")) & F.col("_to").eqNullSafe(F.col("_bo"))
    # A cut's rank is never null, so a non-null top rank marks a row of the top side.
    from_top = F.col(top_col).isNotNull()
    cut = top.join(bottom, same, "full_outer").select(
        F.when(from_top, F.col("_tg")).otherwise(F.col("_bg")).alias("_g"),
        F.when(from_top, F.col("_to")).otherwise(F.col("_bo")).alias("_o"),
        top_col,
        bottom_col,
    )
    cut = lookup.bounded_broadcast(cut.checkpoint())
    return df.join(cut, **_cut_join(df, group, order)).drop("_g", "_o")


def _share_cuts(df: DataFrame, group: str, order: str, share: float, slack: float) -> DataFrame:
    """``(_g, _cut, _sure)``: the least value of each group within the share, if it lies where a sketch expects it."""
    # Nulls rank last, as if they were less than all values.
    place = F.coalesce(F.col(order).cast("double"), F.lit(-float("inf")))
    quantiles = [max(0.0, 1 - share - slack), min(1.0, 1 - share + slack)]
    expected = df.groupBy(F.col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("_total"), F.percentile_approx(place, quantiles, SKETCH_ACCURACY).alias("_near")
    )
    expected = lookup.bounded_broadcast(expected.checkpoint())
    near = df.select(F.col(group), F.col(order), place.alias("_place")).join(expected, F.col(group).eqNullSafe(F.col("_g")))
    above = F.col("_place") > F.col("_near")[1]
    counts = (
        near.filter(F.col("_place") >= F.col("_near")[0])
        .groupBy("_g", "_total", "_near", above.alias("_above"), F.when(~above, F.col(order)).alias("_o"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    falling = Window.partitionBy("_g").orderBy(F.desc("_above"), F.col("_o").desc_nulls_last())
    ahead = F.coalesce(F.sum("_n").over(falling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.col("_total") * F.lit(share)
    judged = counts.withColumn("_ahead", ahead).withColumn("_in", F.col("_ahead") < wanted)
    cut = F.max_by(F.struct("_o"), "_ahead")
    return (
        judged.filter("_in").groupBy("_g").agg(
            cut.alias("_cut"), F.max_by("_above", "_ahead").alias("_higher"),
            F.max(F.col("_ahead") + F.col("_n")).alias("_reached"), F.first("_total").alias("_all"),
        )
        # The cut is settled when the next lower value would begin beyond the share.
        .select("_g", "_cut", (~F.col("_higher") & (F.col("_reached") >= F.col("_all") * F.lit(share))).alias("_sure"))
    )


def top_share(df: DataFrame, group: str, order: str, share: float) -> DataFrame:
    """Rows of which fewer than ``share`` of their group's rows rank strictly ahead (by the number ``order``, descending).

    Ties are kept. A quantile sketch tells where in each group the cut must lie; only
    values near it are counted one by one, so columns with very many distinct values
    don't gather in one task. Should a cut lie elsewhere, the range counted is widened.
    """
    if share <= 0:
        return df.limit(0)
    slack = 5 / SKETCH_ACCURACY
    while True:
        cuts = _share_cuts(df, group, order, share, slack).checkpoint()
        if slack >= 1 or cuts.filter(~F.col("_sure")).isEmpty():
            break
        slack *= 100
    kept = F.col("_cut._o").isNull() | (df[order] >= F.col("_cut._o"))
    cuts = lookup.bounded_broadcast(cuts)
    return df.join(cuts, df[group].eqNullSafe(F.col("_g")) & kept).select(*[df[name] for name in df.columns])


def cohort_means(
    ranked: DataFrame,
    group: str,
    measures: dict[str, str],
    size_as: str = "cohort_size",
) -> DataFrame:
    """Per group of a ranked cohort: its size and the mean of each measure."""
    aggs = [F.count(F.lit(1)).alias(size_as)] + [
        F.avg(F.col(c).cast("double")).alias(out) for out, c in measures.items()
    ]
    return ranked.groupBy(group).agg(*aggs)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, nulls first).

    Planned as a distributed top-k: each partition keeps its own first ``n``
    and only those are merged.
    """
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)
