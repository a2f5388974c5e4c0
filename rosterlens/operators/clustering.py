"""K-means segmentation: MLlib fit, nearest-centre assignment, sizes and cost.

The fit runs MLlib's ``KMeans`` (parallel k-means++ seeding, Lloyd
iterations) over the points, then polishes the result with a few more Lloyd
passes under a fixed convention so that the returned model is easy to use
and check:

* centres are numbered 0.. in ascending coordinate order;
* each point belongs to its nearest centre by squared distance, ties to
  the lowest id;
* every centre has at least one member and equals its members' mean;
* with d distinct points there are min(k, d) distinct centres (an empty
  cluster is reseeded at the point farthest from its centre).

Equal points are counted once, beforehand, and carry their number as weight,
so ties and copies do not make a fit slower. The counted points are
checkpointed. Each pass is one distributed aggregate over them with k rows
coming back to the driver; the points themselves never leave the executors.
Passes go on until the centres are settled: every pass lowers the cost or is
the last, so they end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.functions.geometry import nearest_center

Center = tuple[float, ...]
WEIGHT = "_weight"
# Distance from its members' mean at which a centre is settled.
SETTLED = 1e-9


def _points(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    xcols = [f"_x{i}" for i in range(len(cols))]
    pts = df.select(*[F.col(c).cast("double").alias(x) for c, x in zip(cols, xcols)]).dropna()
    return pts.groupBy(*xcols).agg(F.count(F.lit(1)).alias(WEIGHT)), xcols


def _mllib_centers(pts: DataFrame, xcols: list[str], k: int, seed: int, max_iter: int, tol: float) -> list[Center]:
    vec = pts.select(array_to_vector(F.array(*xcols)).alias("features"), F.col(WEIGHT).cast("double").alias(WEIGHT))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", weightCol=WEIGHT).fit(vec)
    return [tuple(float(v) for v in c) for c in model.clusterCenters()]


def _lloyd_pass(pts: DataFrame, xcols: list[str], centers: list[Center]) -> dict[int, tuple[int, Center]]:
    """One assignment + mean step: ``{id: (members, mean)}`` for non-empty centres."""
    nc = nearest_center([F.col(x) for x in xcols], centers)
    stats = (
        pts.select(nc["id"].alias("id"), WEIGHT, *xcols)
        .groupBy("id")
        .agg(F.sum(WEIGHT).alias("n"), *[(F.sum(F.col(x) * F.col(WEIGHT)) / F.sum(WEIGHT)).alias(x) for x in xcols])
        .collect()
    )
    return {r["id"]: (r["n"], tuple(float(r[x]) for x in xcols)) for r in stats}


def _farthest_points(pts: DataFrame, xcols: list[str], centers: list[Center], n: int) -> list[Center]:
    """The ``n`` distinct points farthest from their nearest centre."""
    nc = nearest_center([F.col(x) for x in xcols], centers)
    rows = (
        pts.select(*xcols, nc["dist2"].alias("d2"))
        .filter(F.col("d2") > 0)
        .orderBy(F.col("d2").desc(), *xcols)
        .limit(n)
        .collect()
    )
    return [tuple(float(r[x]) for x in xcols) for r in rows]


def fit_kmeans(
    df: DataFrame,
    cols: Sequence[str],
    k: int = 9,
    seed: int = 1,
    max_iter: int = 20,
    tol: float = 1e-4,
) -> list[Center]:
    """Fit k-means on the numeric columns ``cols`` of ``df``; returns the centres in id order."""
    pts, xcols = _points(df, cols)
    pts = pts.checkpoint()
    if pts.limit(1).count() == 0:
        return []
    centers = sorted(set(_mllib_centers(pts, xcols, k, seed, max_iter, tol)))
    if len(centers) < k:
        # MLlib finds fewer centres when the points have fewer distinct values
        # (or, rarely, when seeding picks too few). Only then look at the
        # distinct points: with fewer than k, each is a centre (cost 0).
        distinct = pts.limit(k).collect()
        if len(distinct) < k:
            return sorted(tuple(float(r[x]) for x in xcols) for r in distinct)
    while True:
        if len(centers) < k:
            centers = sorted(set(centers) | set(_farthest_points(pts, xcols, centers, k - len(centers))))
        stats = _lloyd_pass(pts, xcols, centers)
        moved = sorted(set(mean for _, mean in stats.values()))
        shift = max(
            (abs(a - b) for (i, c) in enumerate(centers) if i in stats for a, b in zip(c, stats[i][1])),
            default=0.0,
        )
        if len(stats) == len(centers) == k and shift <= SETTLED:
            return centers
        centers = moved


def assign_clusters(
    df: DataFrame,
    cols: Sequence[str],
    centers: Sequence[Center],
    out: str = "prediction",
    center_cols: Sequence[str] | None = None,
    dist_col: str | None = None,
) -> DataFrame:
    """Add the nearest centre id (ties to the lowest id) and optionally its coordinates and squared distance."""
    nc = nearest_center([F.col(c) for c in cols], centers)
    new = {"_nc": nc}
    out_df = df.withColumns(new).withColumn(out, F.col("_nc.id"))
    if center_cols:
        for j, name in enumerate(center_cols):
            coords = F.array(*[F.lit(float(c[j])) for c in centers])
            out_df = out_df.withColumn(name, F.element_at(coords, F.col(out) + 1))
    if dist_col:
        out_df = out_df.withColumn(dist_col, F.col("_nc.dist2"))
    return out_df.drop("_nc")


def cluster_summary(
    assigned: DataFrame,
    centers: Sequence[Center],
    cols: Sequence[str],
    pred: str = "prediction",
    dist2: str = "dist2",
) -> DataFrame:
    """One row per centre, empty ones included: id, coordinates, members and cost.

    A single global aggregate with two conditional sums per centre, so no
    rows are shuffled by cluster id however unevenly they fall.
    """
    aggs = []
    for i in range(len(centers)):
        hit = F.col(pred) == F.lit(i)
        aggs += [F.count_if(hit).alias(f"m{i}"), F.sum(F.when(hit, F.col(dist2))).alias(f"c{i}")]
    rows = [
        F.struct(
            F.lit(i).cast("int").alias(pred),
            *[F.lit(float(v)).alias(c) for c, v in zip(cols, ctr)],
            F.col(f"m{i}").cast("long").alias("members"),
            F.coalesce(F.col(f"c{i}"), F.lit(0.0)).alias("cost"),
        )
        for i, ctr in enumerate(centers)
    ]
    if not rows:
        schema = f"{pred} int, " + ", ".join(f"{c} double" for c in cols) + ", members bigint, cost double"
        return assigned.sparkSession.createDataFrame([], schema)
    return assigned.agg(*aggs).select(F.inline(F.array(*rows)))


def cluster_cost(assigned: DataFrame, dist2: str = "dist2", out: str = "cost") -> DataFrame:
    """One row: the sum of squared distances to the assigned centres (0 when empty)."""
    return assigned.agg(F.coalesce(F.sum(F.col(dist2)), F.lit(0.0)).alias(out))
