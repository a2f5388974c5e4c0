"""Whole-table invariants of the roster jobs on the delivered tables."""

import pytest

from rosterlens.plans import jobs

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_rejects_and_parsed_rows_cover_the_roster(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    parsed = jobs.normalize_values(spark, root).filter("value IS NOT NULL").count()
    rejected = jobs.value_rejects(spark, root).count()
    assert parsed + rejected == jobs.drop_unused_columns(spark, root).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_sum_to_the_prepared_rows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    prepared = jobs.prepare_roster(spark, root).count()
    assert jobs.age_trend_report(spark, root).agg({"players": "sum"}).first()[0] == prepared
    assert jobs.scatter_points(spark, root).agg({"n": "sum"}).first()[0] == prepared
    assert jobs.scatter_grid(spark, root).agg({"n": "sum"}).first()[0] == prepared
    assert jobs.fixed_cluster_sizes(spark, root).agg({"members": "sum"}).first()[0] == prepared


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_known_rows_split_the_roster(spark, data_dir, folder):
    from rosterlens.sources.readers import read_players

    root = f"{data_dir}/{folder}"
    split = jobs.split_by_known_position(spark, root)
    assert split["quarantined"].count() + split["known"].count() == read_players(spark, root).count()
    assert split["known"].columns == read_players(spark, root).columns


def test_scaled_columns_stay_in_range(spark, data_dir):
    df = jobs.minmax_scale_columns(spark, f"{data_dir}/odd")
    for c in ("age_scaled", "overall_scaled", "potential_scaled", "value_scaled"):
        row = df.agg({c: "min"}).first()[0], df.agg({c: "max"}).first()[0]
        assert 0.0 <= row[0] <= row[1] <= 1.0


def test_report_side_outputs_match_the_lazy_queries(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    means = sorted(jobs.best_by_position_report(spark, root).collect())
    lazy = sorted(jobs.top_cohort_means(spark, root).collect())
    assert [(r[0], r[1]) for r in means] == [(r[0], r[1]) for r in lazy]
    rows = jobs.top_cohort_segmentation(spark, root).count()
    assert rows == jobs.top_ranked_by_position(spark, root).count()


def test_answers_do_not_depend_on_partitioning(spark, data_dir):
    from rosterlens.plans import roster
    from rosterlens.sources.readers import read_players
    from tests.compare import assert_same_rows

    players = read_players(spark, f"{data_dir}/odd")
    shuffled = players.repartition(7, "name")
    for analysis in (roster.cohort_gap, roster.age_profile, roster.value_correlation_report, roster.value_by_club):
        once = analysis(roster.prepare_roster(players)).collect()
        again = analysis(roster.prepare_roster(shuffled)).collect()
        assert_same_rows(again, [tuple(r) for r in once])
