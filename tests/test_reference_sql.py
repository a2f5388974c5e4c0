"""Every query that has reference SQL returns the same rows as DuckDB does."""

import pytest

from rosterlens.plans import jobs, reference_sql
from rosterlens.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows, duck_rows

BATCH = [
    "drop_unused_columns", "strip_currency_symbols", "millions_rows", "thousands_rows",
    "suffix_rows_union", "normalize_values", "normalize_values_keep_plain",
    "normalize_money_columns", "value_rejects", "quarantine_unknown_positions",
    "drop_incomplete_rows", "minmax_scale_columns", "column_bounds", "prepare_roster",
    "assemble_features", "vector_component", "top_ranked_by_position", "bottom_ranked_by_position",
    "top_cohort_means", "bottom_cohort_means", "best_by_position_report",
    "least_worthy_by_position_report", "cohort_gap_by_position", "line_cohort_means", "growth_prospects_by_position", "undervalued_by_position", "preview_top_ranked",
    "preview_bottom_ranked", "preview_prepared", "target_correlations",
    "strongest_correlation", "value_correlation_report", "value_by_club", "avg_value_by_age",
    "avg_overall_by_age", "age_trend_report", "scatter_points", "scatter_grid",
    "assign_fixed_centers", "fixed_centers_cost", "fixed_cluster_sizes",
    "cluster_points_fixed", "cluster_members_fixed", "roster_duplicate_report",
    "dedupe_roster_updates", "latest_update_per_player", "apply_roster_updates",
    "current_top_cohort_means",
]
STREAMS = [
    "stream_normalize_values", "stream_age_profile", "stream_latest_values",
    "stream_top_ranked_by_position",
]


def _func(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", BATCH + STREAMS)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    got = _func(name)(spark, root)
    sql = getattr(reference_sql, name.upper())
    assert_same_rows(got.collect(), duck_rows(root, sql))


def test_columns_follow_the_declared_order(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert jobs.prepare_roster(spark, root).columns == [
        "player_id", "name", "age", "nationality", "overall", "potential", "club", "value",
        "position", "age_scaled", "overall_scaled", "potential_scaled", "value_scaled",
    ]
    assert jobs.top_cohort_means(spark, root).dtypes == [
        ("position", "string"), ("cohort_size", "bigint"), ("avg_value", "double"), ("avg_overall", "double"),
    ]
    assert dict(jobs.top_ranked_by_position(spark, root).dtypes)["rank"] == "int"
