"""Every analysis against its check SQL, run by DuckDB over the same Parquet tables.

Runs on the smallest scale and on the odd-rows copy (NULLs, repeated rows,
repeated keys).
"""

import os

import pytest

from talentflow.operators import (bonuses
                                  )
from talentflow.plans import analyses as A
from talentflow.plans import steps
from tests.conftest import data_root
from tests.oracle import assert_same

STEPS = {
    "total_compensation": (steps.total_compensation, steps.TOTAL_COMPENSATION_SQL),
    "rating_points": (steps.rating_points, steps.RATING_POINTS_SQL),
    "completed_training": (steps.completed_training, steps.COMPLETED_TRAINING_SQL),
    "composite_score": (steps.composite_score, steps.COMPOSITE_SCORE_SQL),
    "job_switch_flag": (steps.job_switch_flag, steps.JOB_SWITCH_FLAG_SQL),
    "tenure_months": (steps.tenure_months, steps.TENURE_MONTHS_SQL),
    "normalized_scores": (steps.normalized_scores, steps.NORMALIZED_SCORES_SQL),
    "retention_score": (steps.retention_score, steps.RETENTION_SCORE_SQL),
    "close_open_assignments": (steps.close_open_assignments, steps.CLOSE_OPEN_ASSIGNMENTS_SQL),
    "overlap_filter": (steps.overlap_filter, steps.OVERLAP_FILTER_SQL),
    "overlap_days": (steps.overlap_days, steps.OVERLAP_DAYS_SQL),
    "join_department": (steps.join_department, steps.JOIN_DEPARTMENT_SQL),
    "join_job": (steps.join_job, steps.JOIN_JOB_SQL),
    "join_geography": (steps.join_geography, steps.JOIN_GEOGRAPHY_SQL),
    "join_performance_inputs": (steps.join_performance_inputs, steps.JOIN_PERFORMANCE_INPUTS_SQL),
    "join_retention_inputs": (steps.join_retention_inputs, steps.JOIN_RETENTION_INPUTS_SQL),
    "bonus_summary": (steps.bonus_summary, steps.BONUS_SUMMARY_SQL),
    "training_summary": (steps.training_summary, steps.TRAINING_SUMMARY_SQL),
    "job_switch_count": (steps.job_switch_count, steps.JOB_SWITCH_COUNT_SQL),
    "job_switch_history": (steps.job_switch_history, steps.JOB_SWITCH_HISTORY_SQL),
    "overlap_totals": (steps.overlap_totals, steps.OVERLAP_TOTALS_SQL),
    "overlap_details": (steps.overlap_details, steps.OVERLAP_DETAILS_SQL),
    "salary_rank": (steps.salary_rank, steps.SALARY_RANK_SQL),
    "previous_job": (steps.previous_job, steps.PREVIOUS_JOB_SQL),
    "normalized_tenure": (steps.normalized_tenure, steps.NORMALIZED_TENURE_SQL),
    "normalized_job_switches": (steps.normalized_job_switches, steps.NORMALIZED_JOB_SWITCHES_SQL),
    "previous_end_date": (steps.previous_end_date, steps.PREVIOUS_END_DATE_SQL),
    "overlapping_job_id": (steps.overlapping_job_id, steps.OVERLAPPING_JOB_ID_SQL),
    "order_by_overlaps": (steps.order_by_overlaps, steps.ORDER_BY_OVERLAPS_SQL),
    "preview_rows": (steps.preview_rows, steps.PREVIEW_ROWS_SQL),
}


@pytest.mark.parametrize("name", sorted(STEPS))
def test_step_matches_check_sql(spark, name):
    runner, sql = STEPS[name]
    root = os.path.join(data_root(), "odd")
    assert_same(runner(spark, root), root, sql)


def test_overlapping_jobs_sorted_by_count(spark):
    root = os.path.join(data_root(), "sf0.001")
    rows = A.overlapping_jobs(spark, root).collect()
    keys = [(-r.total_overlaps, r.employee_id) for r in rows]
    assert keys == sorted(keys)
