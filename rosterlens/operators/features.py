"""Feature preparation: extrema, min-max scaling and feature arrays.

Scaling is a fit (one global aggregate whose single row of extrema is the
fitted state, like MLlib's scaler) followed by a projection that carries
the extrema as literals. The aggregate is computed partially on every
partition, so it never moves rows; the projection needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.scaling import minmax_scaled


def column_bounds(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """``<c>_min`` and ``<c>_max`` of every column, nulls (and NaN) ignored: one row, or one for each value of ``by``."""
    aggs = []
    for c in cols:
        x = F.col(c)
        if dict(df.dtypes)[c] in ("double", "float"):
            x = F.when(~F.isnan(x), x)
        aggs += [F.min(x).alias(f"{c}_min"), F.max(x).alias(f"{c}_max")]
    return df.groupBy(*([by] if by else [])).agg(*aggs)


def fit_bounds(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """The extrema of ``cols`` as ``{col: (min, max)}``: one small driver-side row."""
    row = column_bounds(df, cols).first()
    return {c: (row[f"{c}_min"], row[f"{c}_max"]) for c in cols}


def apply_minmax(df: DataFrame, bounds: dict[str, tuple], digits: int = 4, suffix: str = "_scaled") -> DataFrame:
    """Add ``<c>_scaled`` for each fitted column, keeping the originals."""
    return df.withColumns(
        {
            f"{c}{suffix}": minmax_scaled(F.col(c), F.lit(lo), F.lit(hi), digits)
            for c, (lo, hi) in bounds.items()
        }
    )


def minmax_scale(df: DataFrame, cols: Sequence[str], digits: int = 4) -> DataFrame:
    """Fit extrema over all rows of ``df`` and add the scaled columns."""
    return apply_minmax(df, fit_bounds(df, cols), digits)


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = "features", keep: Sequence[str] | None = None) -> DataFrame:
    """Pack numeric columns, in order, into one ``array<double>`` column."""
    arr = F.array(*[F.col(c).cast("double") for c in cols]).alias(out)
    if keep is None:
        return df.withColumn(out, arr)
    return df.select(*keep, arr)


def vector_component(df: DataFrame, col: str, index: int = 0, digits: int | None = 4, out: str | None = None) -> DataFrame:
    """Element ``index`` of an array or MLlib vector column, optionally rounded half up."""
    src = F.col(col)
    if df.schema[col].dataType.typeName() not in ("array",):
        src = vector_to_array(src)
    val = F.get(src, index).cast("double")
    if digits is not None:
        scale = float(10**digits)
        val = F.floor(val * F.lit(scale) + F.lit(0.5)) / F.lit(scale)
    return df.withColumn(out or col, val)
