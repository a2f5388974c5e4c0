"""K-means fits obey their laws; fixed-centre assignment and summaries agree."""

import math

import pytest
from pyspark.sql import functions as F

from rosterlens.operators import clustering
from rosterlens.plans import jobs, roster

GRID = [(x, y) for x in (0.1, 0.5, 0.9) for y in (0.1, 0.5, 0.9)]


def check_laws(points, labels, centers, k):
    """points: [(x, y)], labels: [prediction], centers: {id: (cx, cy)}."""
    distinct = set(points)
    assert len(centers) == min(k, len(distinct))
    ids = sorted(centers)
    assert ids == list(range(len(ids)))
    coords = [centers[i] for i in ids]
    assert coords == sorted(coords) and len(set(coords)) == len(coords)
    members = {i: [] for i in ids}
    for (x, y), pred in zip(points, labels):
        d = [(x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in coords]
        assert pred == min(range(len(d)), key=lambda i: (d[i], i))
        members[pred].append((x, y))
    for i, pts in members.items():
        assert pts, f"centre {i} has no member"
        mx = sum(p[0] for p in pts) / len(pts)
        my = sum(p[1] for p in pts) / len(pts)
        assert abs(mx - coords[i][0]) <= 0.01 and abs(my - coords[i][1]) <= 0.01


def _blobs(spark, partitions):
    rows = []
    for cx, cy in GRID:
        for dx in (-0.01, 0.01):
            for dy in (-0.01, 0.01):
                rows.append((len(rows), cx + dx, cy + dy))
    return spark.createDataFrame(rows, "id int, overall_scaled double, value_scaled double").repartition(partitions, "id")


@pytest.mark.parametrize("partitions", [1, 4])
def test_separated_blobs_are_recovered(spark, partitions):
    df = _blobs(spark, partitions)
    centers = clustering.fit_kmeans(df, ["overall_scaled", "value_scaled"], k=9, seed=1)
    assert len(centers) == 9
    for (cx, cy), (gx, gy) in zip(centers, GRID):
        assert math.isclose(cx, gx, abs_tol=1e-9) and math.isclose(cy, gy, abs_tol=1e-9)
    labelled = clustering.assign_clusters(df, ["overall_scaled", "value_scaled"], centers, dist_col="dist2")
    summary = clustering.cluster_summary(labelled, centers, ["overall_scaled", "value_scaled"]).collect()
    assert [r["members"] for r in summary] == [4] * 9
    cost = clustering.cluster_cost(labelled).first()["cost"]
    assert math.isclose(cost, 0.0072, abs_tol=1e-12)


def test_fewer_points_than_clusters(spark):
    df = spark.createDataFrame([(0.1, 0.2), (0.1, 0.2), (0.3, 0.4), (0.5, 0.0)], "x double, y double")
    assert clustering.fit_kmeans(df, ["x", "y"], k=9) == [(0.1, 0.2), (0.3, 0.4), (0.5, 0.0)]
    assert clustering.fit_kmeans(df.limit(0), ["x", "y"], k=9) == []


def test_assignment_ties_go_to_the_lowest_id(spark):
    df = spark.createDataFrame([(0.5, 0.5)], "x double, y double")
    got = clustering.assign_clusters(df, ["x", "y"], [(0.0, 0.5), (1.0, 0.5)]).first()["prediction"]
    assert got == 0


def test_empty_fixed_clusters_are_listed(spark):
    df = spark.createDataFrame([(0.1, 0.1), (0.12, 0.1)], "overall_scaled double, value_scaled double")
    labelled = clustering.assign_clusters(df, roster.CLUSTER_COLUMNS, GRID, dist_col="dist2")
    rows = clustering.cluster_summary(labelled, GRID, roster.CLUSTER_COLUMNS).collect()
    assert [r["members"] for r in rows] == [2] + [0] * 8
    assert math.isclose(rows[0]["cost"], 0.0004) and all(r["cost"] == 0.0 for r in rows[1:])


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_top_cohort_segments_obey_the_laws(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = jobs.kmeans_segments(spark, root).collect()
    cohort = jobs.top_ranked_by_position(spark, root).count()
    assert len(rows) == cohort
    points = [(r["overall_scaled"], r["value_scaled"]) for r in rows]
    centers = {r["prediction"]: (r["center_overall_scaled"], r["center_value_scaled"]) for r in rows}
    check_laws(points, [r["prediction"] for r in rows], centers, 9)


def test_centres_sizes_and_cost_agree(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    centers = jobs.kmeans_centers(spark, root).collect()
    cohort = jobs.top_ranked_by_position(spark, root).count()
    assert sum(r["members"] for r in centers) == cohort
    total = jobs.kmeans_cost(spark, root).first()["cost"]
    assert math.isclose(sum(r["cost"] for r in centers), total, rel_tol=1e-9)
    members = jobs.cluster_members(spark, root)
    assert members.count() == cohort
    layout = {(r["prediction"], r["figure"], r["panel"]) for r in members.select("prediction", "figure", "panel").distinct().collect()}
    assert (1, 1, 2) in layout and (0, 3, 4) in layout


def test_segment_by_strongest_feature_uses_the_winner(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    best = jobs.strongest_correlation(spark, root).first()["feature"]
    rows = jobs.segment_by_strongest_feature(spark, root).collect()
    assert {r["feature"] for r in rows} == {best}
    points = [(r["x"], r["value_scaled"]) for r in rows]
    centers = {r["prediction"]: (r["center_x"], r["center_value_scaled"]) for r in rows}
    check_laws(points, [r["prediction"] for r in rows], centers, 9)


def test_scoring_labels_every_prepared_row(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    scored = jobs.score_roster_with_segments(spark, root)
    assert scored.count() == jobs.prepare_roster(spark, root).count()
    per_centre = scored.groupBy("prediction").agg(
        F.countDistinct("center_overall_scaled", "center_value_scaled").alias("n")
    )
    assert per_centre.filter("n != 1").count() == 0


def test_segment_preview_is_the_first_rows_of_the_segments(spark, data_dir):
    root = f"{data_dir}/odd"
    preview = jobs.preview_segments(spark, root).collect()
    assert 0 < len(preview) <= 500
    keys = [(r["prediction"], r["position"], r["rank"], r["player_id"]) for r in preview]
    assert keys == sorted(keys)
    assert len(preview) == min(500, jobs.top_ranked_by_position(spark, root).count())
