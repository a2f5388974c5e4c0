"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.storage import written


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells edge sets apart: their number and sums over two hashes."""
    hashes = [F.sum(F.xxhash64(F.lit(seed), "high", "low").cast("decimal(38,0)")) for seed in (1, 2)]
    return tuple(edges.agg(F.count("*"), *hashes).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every node that has a link.

    Every round first points each node's larger neighbours at the smallest
    node of its neighbourhood, then does the same for its smaller ones; the
    graph turns into stars in few rounds, however long its chains. No
    neighbourhood is gathered anywhere: rounds are aggregates and joins.
    Repeated links, self-links and links with a null end change nothing.
    """
    low, high = F.least(a, b), F.greatest(a, b)
    edges = links.filter(F.col(a) != F.col(b)).select(high.alias("high"), low.alias("low")).distinct()
    edges = written(edges, "links")
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
            edges.select("low", "high")
        )
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        larger = both.filter("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high")
        stars = smaller.select("high", F.col("least").alias("low")).unionAll(
            smaller.filter("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        )
        edges = written(stars.distinct(), "stars")
        before, now = now, _fingerprint(edges)
    roots = edges.select(F.col("low").alias("id"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).unionAll(roots)
