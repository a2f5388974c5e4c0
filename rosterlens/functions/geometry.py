"""Nearest-centre assignment as a native expression.

With k centres known on the driver (k is small and fixed by the caller),
the nearest centre of every row is one projection: build the k
(squared distance, id) pairs and take their minimum. Struct comparison
orders by distance first and id second, so ties go to the lowest id. No
join, no shuffle and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(coords: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum of squared coordinate differences, in doubles."""
    total = None
    for c, v in zip(coords, center):
        d = c.cast("double") - F.lit(float(v))
        term = d * d
        total = term if total is None else total + term
    return total


def nearest_center(coords: Sequence[Column], centers: Sequence[Sequence[float]]) -> Column:
    """Struct ``(dist2 double, id int)`` of the nearest centre; ties to the lowest id.

    Null when a coordinate is null or there are no centres.
    """
    if not centers:
        return F.lit(None).cast("struct<dist2:double,id:int>")
    pairs = [
        F.struct(squared_distance(coords, ctr).alias("dist2"), F.lit(i).cast("int").alias("id"))
        for i, ctr in enumerate(centers)
    ]
    best = pairs[0] if len(pairs) == 1 else F.array_min(F.array(*pairs))
    missing = None
    for c in coords:
        m = c.isNull()
        missing = m if missing is None else (missing | m)
    return F.when(~missing, best)
