"""How many clusters a set of points has: k-means for several k, judged by silhouette."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.operators import clustering

FITS_AT_ONCE = 4


def silhouette(points: DataFrame, cols: Sequence[str], weight: str, centers: Sequence[clustering.Center]) -> tuple[float, list[int]]:
    """Mean silhouette of weighted points by squared distance, and the members of each cluster.

    A point's mean squared distance to a cluster follows from the cluster's size, mean
    and mean square, so points are never paired.
    """
    labelled = clustering.assign_clusters(points, cols, centers)
    square = sum((F.col(c) * F.col(c) for c in cols), F.lit(0.0))
    n = F.sum(weight)
    means = [(F.sum(F.col(c) * F.col(weight)) / n).alias(c) for c in cols]
    rows = labelled.groupBy("prediction").agg(n.alias("n"), *means, (F.sum(square * F.col(weight)) / n).alias("square")).collect()

    def distance(row) -> Column:
        across = sum((F.col(c) * F.lit(row[c]) for c in cols), F.lit(0.0))
        return F.greatest(square - 2 * across + F.lit(row["square"]), F.lit(0.0))

    own = F.lit(None).cast("double")
    for row in rows:
        # The point itself, at distance 0, is not one of the others.
        others = distance(row) * row.n / (row.n - 1) if row.n > 1 else F.lit(None)
        own = F.when(F.col("prediction") == row.prediction, others).otherwise(own)
    other = F.least(*[F.when(F.col("prediction") != row.prediction, distance(row)) for row in rows], F.lit(None))
    score = F.coalesce(F.try_divide(F.col("other") - F.col("own"), F.greatest("own", "other")), F.lit(0.0))
    score = F.when(F.col("own").isNull(), 0.0).otherwise(score)
    judged = labelled.select(weight, own.alias("own"), other.alias("other"))
    mean = judged.agg(F.sum(score * F.col(weight)) / n).first()[0]
    members = {row.prediction: row.n for row in rows}
    return mean, [members.get(i, 0) for i in range(len(centers))]


def cluster_counts(rows: DataFrame, cols: Sequence[str], least: int = 2, most: int = 15, seed: int = 1) -> DataFrame:
    """Every centre of the fits for each number of clusters ``k``, with the fit's silhouette and whether it is the best.

    Columns: ``k``, ``prediction``, ``cols``, ``members``, ``silhouette`` and ``chosen``. There
    are no more clusters than distinct points; with fewer than ``least`` the result is empty.
    """
    rows = rows.select(*cols).dropna().checkpoint()
    points = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    distinct = points.limit(most).count()

    def fit(k: int) -> tuple[int, list[clustering.Center], float, list[int]]:
        centers = clustering.fit_kmeans(rows, cols, k=k, seed=seed)
        return k, centers, *silhouette(points, cols, "rows", centers)

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        jobs = [pool.submit(inheritable_thread_target(rows.sparkSession)(partial(fit, k))) for k in range(least, distinct + 1)]
        fits = [job.result() for job in jobs]
    best = min(fits, key=lambda fit: (-fit[2], fit[0]), default=(None,))[0]
    table = [
        (k, i, *center, n, score, k == best)
        for k, centers, score, members in fits
        for i, (center, n) in enumerate(zip(centers, members, strict=True))
    ]
    names = ", ".join(f"`{c}` double" for c in cols)
    return rows.sparkSession.createDataFrame(table, f"k int, prediction int, {names}, members long, silhouette double, chosen boolean")
