"""Physical plans: work stays in the JVM, scans are pruned, and no product of two big tables."""

from __future__ import annotations

from cohortlens import jobs
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_and_mart_have_no_python_or_cartesian_nodes(spark):
    folder = data_dir("sf0.001")
    for df in [jobs.fact_assessment_event(spark, folder), jobs.progression_mart(spark, folder)]:
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.exclusion_funnel(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "first_name" not in plan and "instrument" not in plan


def test_lookup_sides_are_broadcast(spark):
    plan = plan_text(jobs.fact_assessment_event(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_events_are_shuffled_to_learners_alone(spark):
    # Without automatic broadcasts, as where sessions and learners are many.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(jobs.fact_assessment_event(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan
    assert plan.count("ShuffledHashJoin") == 1 and plan.count("BroadcastHashJoin") == 2
