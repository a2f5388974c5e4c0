"""Correlations and grouped means on small hand-made tables."""

import math

from rosterlens.operators import stats

FEATURES = {"a": "a", "b": "b", "flat": "flat", "gap": "gap"}


def _table(spark):
    rows = [(1.0, 1.0, 4.0, 5.0, 1.0), (2.0, 3.0, 3.0, 5.0, 2.0), (3.0, 2.0, 2.0, 5.0, 3.0), (4.0, 4.0, 1.0, 5.0, None)]
    return spark.createDataFrame(rows, "y double, a double, b double, flat double, gap double")


def test_pearson_edges(spark):
    got = {r["feature"]: r["r"] for r in stats.target_correlations(_table(spark), FEATURES, "y").collect()}
    assert math.isclose(got["a"], 0.8) and math.isclose(got["b"], -1.0)
    assert got["flat"] is None
    assert math.isclose(got["gap"], 1.0)


def test_strongest_is_signed_and_skips_nulls(spark):
    feats = {"a": "a", "b": "b", "flat": "flat"}
    row = stats.strongest_correlation(_table(spark), feats, "y").first()
    assert row["feature"] == "a" and math.isclose(row["r"], 0.8)
    report = {r["feature"]: r["strongest"] for r in stats.correlation_report(_table(spark), feats, "y").collect()}
    assert report == {"a": True, "b": False, "flat": False}


def test_ties_go_to_the_first_name(spark):
    df = _table(spark).selectExpr("y", "a AS z", "a AS c")
    assert stats.strongest_correlation(df, {"z": "z", "c": "c"}, "y").first()["feature"] == "c"


def test_all_null_gives_one_null_row(spark):
    df = _table(spark).limit(1)
    rows = stats.strongest_correlation(df, {"a": "a", "b": "b"}, "y").collect()
    assert len(rows) == 1 and rows[0]["feature"] is None and rows[0]["r"] is None
    report = stats.correlation_report(df, {"a": "a", "b": "b"}, "y").collect()
    assert [r["strongest"] for r in report] == [False, False]


def test_group_means_and_counts(spark):
    df = spark.createDataFrame([(20, 1.0, 60), (20, 3.0, 70), (21, 5.0, 80)], "age int, value double, overall int")
    got = {
        r["age"]: (r["players"], r["avg_value"], r["avg_overall"])
        for r in stats.group_means(df, ["age"], {"avg_value": "value", "avg_overall": "overall"}, count_as="players").collect()
    }
    assert got == {20: (2, 2.0, 65.0), 21: (1, 5.0, 80.0)}
