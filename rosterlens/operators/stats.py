"""Correlations and grouped means.

All three correlations come from a single global aggregate (partial on
every partition, one row at the end) instead of one job per pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson r of ``x`` and ``y`` over rows where both are non-null.

    ``sxy / sqrt(sxx * syy)`` from the regression moments; null (never an
    error) for a constant column or fewer than two rows, clamped to [-1, 1]
    against rounding.
    """
    yc, xc = F.col(y), F.col(x)
    both = xc.isNotNull() & yc.isNotNull()
    # Merged moments of a constant column can differ from zero by rounding.
    varies = [F.min(F.when(both, c)) < F.max(F.when(both, c)) for c in (xc, yc)]
    r = F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))
    r = F.when(varies[0] & varies[1], r)
    # greatest/least skip nulls, so clamp only a non-null r.
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_row(df: DataFrame, features: dict[str, str], target: str) -> DataFrame:
    """One row with column ``r_<name>`` per ``{name: column}`` feature."""
    return df.agg(*[pearson(col, target).alias(f"r_{name}") for name, col in features.items()])


def _pairs(features: dict[str, str]) -> Column:
    return F.array(
        *[F.struct(F.lit(name).alias("feature"), F.col(f"r_{name}").alias("r")) for name in features]
    )


def _best(features: dict[str, str]) -> tuple[Column, Column]:
    """(feature, r) of the largest non-null signed r; ties to the first name alphabetically."""
    valid = F.filter(_pairs(features), lambda p: p["r"].isNotNull())
    best_r = F.array_max(F.transform(valid, lambda p: p["r"]))
    best_feature = F.array_min(F.transform(F.filter(valid, lambda p: p["r"] == best_r), lambda p: p["feature"]))
    return best_feature, best_r


def target_correlations(df: DataFrame, features: dict[str, str], target: str) -> DataFrame:
    """``(feature, r)``: one row per feature, in the given order."""
    row = correlation_row(df, features, target)
    return row.select(F.inline(_pairs(features)))


def strongest_correlation(df: DataFrame, features: dict[str, str], target: str) -> DataFrame:
    """One row ``(feature, r)``: the largest signed r; both null when every r is null."""
    best_feature, best_r = _best(features)
    return correlation_row(df, features, target).select(best_feature.alias("feature"), best_r.alias("r"))


def correlation_report(df: DataFrame, features: dict[str, str], target: str) -> DataFrame:
    """``(feature, r, strongest)``: every r, flagging the one the strongest pick chooses."""
    best_feature, _ = _best(features)
    row = correlation_row(df, features, target).select(_pairs(features).alias("p"), best_feature.alias("best"))
    return row.select(F.inline("p"), "best").select(
        "feature", "r", F.coalesce(F.col("feature") == F.col("best"), F.lit(False)).alias("strongest")
    )


def group_means(df: DataFrame, keys: Sequence[str], measures: dict[str, str], count_as: str | None = None) -> DataFrame:
    """Per group of ``keys``: ``{out: column}`` means, and optionally the row count.

    One hash aggregate; partial aggregation runs before the shuffle, so a
    group holding a large share of the rows costs no more than any other.
    """
    aggs = []
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    aggs += [F.avg(F.col(c).cast("double")).alias(out) for out, c in measures.items()]
    return df.groupBy(*keys).agg(*aggs)
