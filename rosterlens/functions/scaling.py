"""Min-max scaling with four-decimal rounding, as a native expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minmax_scaled(c: Column, lo: Column, hi: Column, digits: int = 4) -> Column:
    """``(c - lo) / (hi - lo)`` rounded half up to ``digits`` decimals.

    Computed in doubles as ``floor((c - lo) * 10^d / (hi - lo) + 0.5) / 10^d``,
    which gives the same result in every engine that follows IEEE doubles.
    A constant column (``hi == lo``) scales to 0.5; a null value or null
    bounds give null.
    """
    scale = float(10**digits)
    x, mn, mx = c.cast("double"), lo.cast("double"), hi.cast("double")
    scaled = F.floor((x - mn) * F.lit(scale) / (mx - mn) + F.lit(0.5)) / F.lit(scale)
    return (
        F.when(x.isNull() | mn.isNull() | mx.isNull(), F.lit(None).cast("double"))
        .when(mx == mn, F.lit(0.5))
        .otherwise(scaled)
    )
