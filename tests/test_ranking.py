"""Per-group ranks with ties, cohort means, previews and their plans."""

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import ranking


def _ties(spark):
    rows = [("A", 90), ("A", 80), ("A", 80), ("A", 70), ("B", 60), ("B", 60), ("B", 60), ("B", 50), ("C", 40)]
    return spark.createDataFrame([(i, p, o) for i, (p, o) in enumerate(rows)], "id int, position string, overall int")


def _cohort(df):
    return sorted((r["position"], r["overall"], r["rank"]) for r in df.collect())


@pytest.mark.parametrize("method", ["counts", "window"])
def test_top_keeps_ties(spark, method):
    got = _cohort(ranking.rank_within(_ties(spark), "position", "overall", n=2, method=method))
    assert got == [("A", 80, 2), ("A", 80, 2), ("A", 90, 1), ("B", 60, 1), ("B", 60, 1), ("B", 60, 1), ("C", 40, 1)]


@pytest.mark.parametrize("method", ["counts", "window"])
def test_bottom_keeps_ties(spark, method):
    got = _cohort(ranking.rank_within(_ties(spark), "position", "overall", n=2, descending=False, method=method))
    assert got == [("A", 70, 1), ("A", 80, 2), ("A", 80, 2), ("B", 50, 1), ("B", 60, 2), ("B", 60, 2), ("B", 60, 2), ("C", 40, 1)]


def test_top_of_x_is_bottom_of_minus_x(spark):
    df = spark.range(500).selectExpr("id", "CAST(id % 7 AS STRING) AS g", "CAST(id * 13 % 17 AS INT) AS x")
    top = ranking.rank_within(df, "g", "x", n=3).select("id", "rank")
    bottom = ranking.rank_within(df.withColumn("x", -F.col("x")), "g", "x", n=3, descending=False).select("id", "rank")
    assert sorted(top.collect()) == sorted(bottom.collect())


def test_cohort_means_count_repeats(spark):
    df = spark.createDataFrame([("A", 10, 1.0), ("A", 10, 1.0), ("A", 20, 4.0)], "position string, overall int, value double")
    row = ranking.cohort_means(df, "position", {"avg_value": "value", "avg_overall": "overall"}).first()
    assert (row["cohort_size"], row["avg_value"], row["avg_overall"]) == (3, 2.0, 40 / 3)


def test_rank_filter_becomes_a_group_limit_before_the_shuffle(spark):
    df = ranking.rank_within(_ties(spark), "position", "overall", n=2, method="window")
    assert "WindowGroupLimit" in df._jdf.queryExecution().executedPlan().toString()


def test_massive_ties_in_one_group(spark):
    # One group holds most rows, all tied at the top: the whole tie is the cohort.
    df = spark.range(20000).selectExpr(
        "id", "IF(id % 3 = 0, 'B', 'A') AS g", "IF(id % 3 = 0, CAST(id % 50 AS INT), 99) AS x"
    )
    counted = ranking.rank_within(df, "g", "x", n=10)
    assert counted.filter("g = 'A'").count() == 20000 - 6667
    assert counted.filter("g = 'A' AND rank != 1").count() == 0
    assert sorted(counted.collect()) == sorted(ranking.rank_within(df, "g", "x", n=10, method="window").collect())


def test_preview_is_ordered_and_limited(spark):
    df = spark.range(100).selectExpr("CAST(99 - id AS INT) AS a", "CAST(id % 3 AS STRING) AS b")
    assert [r["a"] for r in ranking.preview(df, 5, ["a", "b"]).collect()] == [0, 1, 2, 3, 4]


def test_keep_all_flags_the_cohort(spark):
    df = _ties(spark)
    flagged = {r["id"]: r["rank"] for r in ranking.rank_within(df, "position", "overall", n=2, keep_all=True).collect()}
    cohort = {r["id"]: r["rank"] for r in ranking.rank_within(df, "position", "overall", n=2).collect()}
    assert len(flagged) == df.count()
    assert {i: r for i, r in flagged.items() if r is not None} == cohort
