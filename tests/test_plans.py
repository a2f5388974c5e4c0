"""The physical plans have the shape the library is designed for."""

import re

import pytest

from rosterlens.plans import jobs
from tests.test_reference_sql import BATCH

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_and_no_pairs(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES + PAIR_NODES), plan


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_analyses_read_only_the_nine_columns(spark, data_dir):
    for name in ("top_cohort_means", "age_trend_report", "target_correlations", "scatter_points"):
        df = getattr(jobs, name)
        plan = df(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        for schema in _read_schemas(plan):
            assert len(schema.split(",")) <= 9, (name, schema)


def test_window_rank_is_limited_before_the_shuffle(spark, data_dir):
    from rosterlens.operators import ranking
    from rosterlens.plans import roster
    from rosterlens.sources.readers import read_players

    prepared = roster.prepare_roster(read_players(spark, f"{data_dir}/sf0.001"))
    plan = plan_of(ranking.rank_within(prepared, "position", "overall", method="window"))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_counted_rank_moves_no_rows(spark, data_dir):
    for name in ("top_ranked_by_position", "bottom_ranked_by_position"):
        plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan, plan


def test_update_merge_shuffles_once_per_side(spark, data_dir):
    plan = plan_of(jobs.current_roster(spark, f"{data_dir}/sf0.001"))
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "FullOuter" in plan


def test_fixed_cluster_sizes_need_no_shuffle_by_cluster(spark, data_dir):
    plan = plan_of(jobs.fixed_cluster_sizes(spark, f"{data_dir}/sf0.001"))
    assert "hashpartitioning" not in plan, plan


def test_the_profile_of_a_wide_roster_is_compiled(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")  # adaptive plans hold no generated code yet
    plan = jobs.roster_profile(session, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan()
    debug = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    stages = debug.codegenStringSeq(plan)
    longest = max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))
    assert 0 < longest <= 8000  # bytes; the JVM only interprets longer methods
