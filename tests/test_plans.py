"""Plan shapes that matter at scale: no Python UDFs, pruned scans, broadcast dimensions."""

import os

from talentflow.plans import analyses as A
from tests.conftest import data_root


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _root():
    return os.path.join(data_root(), "sf0.001")


def test_no_python_evaluation_in_analyses(spark):
    for fn in (A.top_performers, A.compensation_analysis, A.job_switches, A.retention_metrics,
               A.overlapping_jobs, A.course_stats, A.bonus_by_year):
        plan = _plan(fn(spark, _root()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_geography_is_broadcast_and_scans_are_pruned(spark):
    df = A.compensation_analysis(spark, _root())
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "phone_number" not in plan


def test_retention_has_no_unpartitioned_window(spark):
    plan = _plan(A.retention_metrics(spark, _root()))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(employee_id" in line or "windowspecdefinition(_rk" in line


def test_running_totals_do_not_window_by_employee_alone(spark):
    plan = _plan(A.bonus_running_total(spark, _root()))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows
    assert all("_kr_part" in line for line in windows)


def test_retention_scans_feeds_once(spark):
    # The per-employee rows are checkpointed, so the final plan reads no feed at all.
    plan = _plan(A.retention_metrics(spark, _root()))
    assert "bonuses.parquet" not in plan and "training_scores.parquet" not in plan


def test_deciles_use_the_distributed_prefix_sum(spark):
    # Every window is either inside one range partition or over the one-row-per-partition
    # offsets table; none numbers all rows in a single task.
    plan = _plan(A.composite_deciles(spark, _root()))
    windows = [line for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert windows and all("_gp_part" in line for line in windows)


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    from talentflow.operators.joins import bounded_broadcast

    big = spark.range(1000).withColumnRenamed("id", "k")
    side = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        small_plan = _plan(big.join(bounded_broadcast(side, max_rows=100), "k"))
        large_plan = _plan(big.join(bounded_broadcast(side, max_rows=10), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in small_plan
    assert "BroadcastHashJoin" not in large_plan and "SortMergeJoin" in large_plan
