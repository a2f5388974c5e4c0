"""Every operator accepts an empty input and returns the right empty (or null) answer."""

from rosterlens.operators import clustering, features, quality, stats, updates
from rosterlens.plans import roster
from rosterlens.sources.schemas import PLAYERS_SCHEMA, ROSTER_UPDATES_SCHEMA


def _empty_players(spark):
    return spark.createDataFrame([], PLAYERS_SCHEMA)


def test_preparation_of_nothing(spark):
    prepared = roster.prepare_roster(_empty_players(spark))
    assert prepared.count() == 0 and prepared.columns == roster.PREPARED_COLUMNS
    bounds = features.column_bounds(roster.normalize_values(roster.drop_unused(_empty_players(spark))), roster.SCALED_SOURCES)
    assert all(v is None for v in bounds.first())


def test_clusters_of_nothing(spark):
    prepared = roster.prepare_roster(_empty_players(spark))
    assert clustering.fit_kmeans(prepared, roster.CLUSTER_COLUMNS) == []
    labelled = roster.assign_grid_centers(prepared)
    sizes = clustering.cluster_summary(labelled, roster.GRID_CENTERS, roster.CLUSTER_COLUMNS).collect()
    assert [(r["members"], r["cost"]) for r in sizes] == [(0, 0.0)] * 9
    assert clustering.cluster_cost(labelled).first()["cost"] == 0.0
    assert clustering.cluster_summary(labelled, [], roster.CLUSTER_COLUMNS).count() == 0
    unlabelled = roster.label_segments(prepared, [])
    assert unlabelled.count() == 0 and "center_overall_scaled" in unlabelled.columns


def test_no_centres_label_nothing(spark):
    df = spark.createDataFrame([(0.5, 0.5)], "overall_scaled double, value_scaled double")
    row = roster.label_segments(df, []).first()
    assert row["prediction"] is None and row["center_overall_scaled"] is None


def test_updates_of_nothing(spark):
    ups = spark.createDataFrame([], ROSTER_UPDATES_SCHEMA)
    assert updates.latest_per_key(ups, "player_id", ["scraped_at", "update_id"]).count() == 0
    assert updates.dedupe_by_key(ups, "update_id").count() == 0
    assert quality.duplicate_report(_empty_players(spark), "player_id").count() == 0
