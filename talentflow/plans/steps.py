"""The building blocks of the five core analyses, each runnable on its own.

Each runner returns the intermediate result of one step — a projection,
predicate, join, aggregate, window or sort — computed by the same function
the analyses use, over the whole warehouse tables under ``root``.  Each
has check SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.functions.pay import total_comp
from talentflow.functions.sqltext import (iso_date_sql, months_between_sql, rating_points_sql,
                                          total_comp_sql)
from talentflow.operators import compensation as comp
from talentflow.operators import history as hist
from talentflow.operators import performance as perf
from talentflow.operators import retention as ret
from talentflow.sources.tables import Warehouse

_TP = perf.TOP_PERFORMERS_SQL
_BONUS_SUMMARY = f"""
SELECT employee_id, SUM(bonus_amount) AS total_bonus, AVG({rating_points_sql()}) AS performance_score
FROM bonuses WHERE employee_id IS NOT NULL GROUP BY employee_id
"""
_TRAINING_SUMMARY = """
SELECT employee_id, AVG(training_score) AS avg_training_score FROM training_scores
WHERE completion_status = 'Completed' AND employee_id IS NOT NULL GROUP BY employee_id
"""
_TENURE = months_between_sql("current_date", iso_date_sql("hire_date"))

# Check SQL for every step, keyed as the runners below.
TOTAL_COMPENSATION_SQL = f"""
SELECT employee_id, salary, commission_pct, {total_comp_sql()} AS total_comp FROM employees
"""
RATING_POINTS_SQL = f"""
SELECT employee_id, performance_rating, {rating_points_sql()} AS points FROM bonuses
"""
COMPLETED_TRAINING_SQL = "SELECT * FROM training_scores WHERE completion_status = 'Completed'"
COMPOSITE_SCORE_SQL = f"""
SELECT b.employee_id, b.performance_score, t.avg_training_score,
       b.performance_score * 0.4 + t.avg_training_score * 0.6 AS composite_score
FROM ({_BONUS_SUMMARY}) b JOIN ({_TRAINING_SUMMARY}) t ON b.employee_id = t.employee_id
"""
_SWITCH_ROWS = f"""
SELECT employee_id, assignment_id, start_day, job_id,
       LAG(job_id) OVER ({hist.EMPLOYEE_ORDER_SQL}) AS prev_job_id
FROM ({hist.ASSIGNMENTS_SQL})
"""
JOB_SWITCH_FLAG_SQL = f"""
SELECT employee_id, assignment_id, job_id, prev_job_id,
       CASE WHEN prev_job_id IS NOT NULL AND job_id IS NOT NULL AND job_id <> prev_job_id
            THEN 1 ELSE 0 END AS is_job_switch
FROM ({_SWITCH_ROWS})
"""
TENURE_MONTHS_SQL = f"SELECT employee_id, hire_date, {_TENURE} AS tenure_months FROM employees"
_COMPONENTS = ret.RETENTION_COMPONENTS_SQL
NORMALIZED_SCORES_SQL = f"""
SELECT employee_id, normalized_performance, normalized_training FROM ({_COMPONENTS})
"""
RETENTION_SCORE_SQL = (f"SELECT employee_id, retention_score FROM ({ret.RETENTION_METRICS_SQL})")
NORMALIZED_TENURE_SQL = f"""
SELECT employee_id, tenure_months, normalized_tenure FROM ({_COMPONENTS})
"""
NORMALIZED_JOB_SWITCHES_SQL = f"""
SELECT employee_id, job_switches, normalized_job_switches FROM ({_COMPONENTS})
"""
CLOSE_OPEN_ASSIGNMENTS_SQL = f"""
SELECT assignment_id, employee_id, job_id, start_day AS start_date,
       COALESCE(end_day, current_date) AS end_date
FROM ({hist.ASSIGNMENTS_SQL})
"""
OVERLAP_FILTER_SQL = f"""
SELECT employee_id, assignment_id, start_day AS start_date, prev_end AS prev_end_date
FROM ({hist.OVERLAP_ROWS_SQL})
"""
OVERLAP_DAYS_SQL = f"""
SELECT employee_id, assignment_id, days AS overlap_duration_days FROM ({hist.OVERLAP_ROWS_SQL})
"""
OVERLAPPING_JOB_ID_SQL = f"""
SELECT employee_id, assignment_id, job_id AS current_job_id, overlapping_job_id
FROM ({hist.OVERLAP_ROWS_SQL})
"""
JOIN_DEPARTMENT_SQL = """
SELECT e.employee_id, e.department_id, d.department_name
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
"""
JOIN_JOB_SQL = """
SELECT e.employee_id, e.job_id, j.job_title FROM employees e LEFT JOIN jobs j ON e.job_id = j.job_id
"""
JOIN_GEOGRAPHY_SQL = f"""
SELECT e.employee_id, e.department_id, g.country_id, g.region_name
FROM employees e LEFT JOIN ({comp.DEPARTMENT_GEOGRAPHY_SQL}) g ON e.department_id = g.department_id
"""
JOIN_PERFORMANCE_INPUTS_SQL = f"""
SELECT e.employee_id, b.total_bonus, b.performance_score, t.avg_training_score
FROM employees e JOIN ({_BONUS_SUMMARY}) b ON e.employee_id = b.employee_id
JOIN ({_TRAINING_SUMMARY}) t ON e.employee_id = t.employee_id
"""
JOIN_RETENTION_INPUTS_SQL = f"""
SELECT employee_id, avg_training_score, performance_score, tenure_months, job_switches
FROM ({ret.RETENTION_INPUTS_SQL})
"""
BONUS_SUMMARY_SQL = _BONUS_SUMMARY
TRAINING_SUMMARY_SQL = _TRAINING_SUMMARY
JOB_SWITCH_COUNT_SQL = f"SELECT employee_id, job_switches FROM ({hist.JOB_SWITCHES_SQL})"
JOB_SWITCH_HISTORY_SQL = f"SELECT employee_id, switch_history FROM ({hist.JOB_SWITCHES_SQL})"
OVERLAP_TOTALS_SQL = f"""
SELECT employee_id, first_name, last_name, total_overlaps, total_overlap_days
FROM ({hist.OVERLAPPING_JOBS_SQL})
"""
OVERLAP_DETAILS_SQL = f"""
SELECT employee_id, first_name, last_name, overlap_details FROM ({hist.OVERLAPPING_JOBS_SQL})
"""
SALARY_RANK_SQL = """
SELECT employee_id, department_id, salary,
       CAST(RANK() OVER (PARTITION BY department_id ORDER BY salary DESC NULLS LAST) AS INTEGER)
         AS salary_rank
FROM employees
"""
PREVIOUS_JOB_SQL = f"""
SELECT employee_id, assignment_id, start_day AS start_date, job_id, prev_job_id FROM ({_SWITCH_ROWS})
"""
PREVIOUS_END_DATE_SQL = f"""
WITH a AS (SELECT * REPLACE (COALESCE(end_day, current_date) AS end_day)
           FROM ({hist.ASSIGNMENTS_SQL}))
SELECT employee_id, assignment_id, start_day AS start_date, end_day AS end_date,
       LAG(end_day) OVER ({hist.EMPLOYEE_ORDER_SQL}) AS prev_end_date
FROM a
"""
ORDER_BY_OVERLAPS_SQL = f"""
SELECT employee_id, first_name, last_name, total_overlaps FROM ({hist.OVERLAPPING_JOBS_SQL})
ORDER BY total_overlaps DESC, employee_id, first_name, last_name
"""
PREVIEW_ROWS_SQL = f"SELECT * FROM ({_TP}) ORDER BY employee_id LIMIT 20"


def _w(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def total_compensation(spark: SparkSession, root: str) -> DataFrame:
    e = _w(spark, root).employees
    return e.select("employee_id", "salary", "commission_pct",
                    total_comp("salary", "commission_pct").alias("total_comp"))


def rating_points(spark: SparkSession, root: str) -> DataFrame:
    return perf.rating_rows(_w(spark, root).bonuses)


def completed_training(spark: SparkSession, root: str) -> DataFrame:
    return perf.completed_training(_w(spark, root).training_scores)


def composite_score(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return perf.composite_scores(w.bonuses, w.training_scores)


def job_switch_flag(spark: SparkSession, root: str) -> DataFrame:
    return (hist.switch_rows(_w(spark, root).job_history)
            .select("employee_id", "assignment_id", "job_id", "prev_job_id",
                    F.col("is_switch").cast("int").alias("is_job_switch")))


def tenure_months(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    e = _w(spark, root).employees
    return e.select("employee_id", "hire_date",
                    ret.tenure_months("hire_date", as_of).alias("tenure_months"))


def _components(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = _w(spark, root)
    return ret.retention_components(w.employees, w.bonuses, w.training_scores,
                                    history=w.job_history, as_of=as_of)


def normalized_scores(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _components(spark, root, as_of).select("employee_id", "normalized_performance",
                                                  "normalized_training")


def retention_score(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _components(spark, root, as_of).select("employee_id", "retention_score")


def normalized_tenure(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _components(spark, root, as_of).select("employee_id", "tenure_months",
                                                  "normalized_tenure")


def normalized_job_switches(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return _components(spark, root, as_of).select("employee_id", "job_switches",
                                                  "normalized_job_switches")


def close_open_assignments(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.closed_assignments(_w(spark, root).job_history, as_of)


def overlap_filter(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return (hist.overlap_rows(_w(spark, root).job_history, as_of)
            .select("employee_id", "assignment_id", F.col("start_day").alias("start_date"),
                    F.col("prev_end").alias("prev_end_date")))


def overlap_days(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return (hist.overlap_rows(_w(spark, root).job_history, as_of)
            .select("employee_id", "assignment_id", "overlap_duration_days"))


def overlapping_job_id(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return (hist.overlap_rows(_w(spark, root).job_history, as_of)
            .select("employee_id", "assignment_id", F.col("job_id").alias("current_job_id"),
                    "overlapping_job_id"))


def join_department(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return comp.join_department(w.employees, w.departments)


def join_job(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return comp.join_job(w.employees, w.jobs)


def join_geography(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return comp.join_geography(w.employees, w.departments, w.locations, w.countries, w.regions)


def join_performance_inputs(spark: SparkSession, root: str) -> DataFrame:
    w = _w(spark, root)
    return perf.performance_inputs(w.employees, w.bonuses, w.training_scores)


def join_retention_inputs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    w = _w(spark, root)
    return ret.retention_inputs(w.employees, w.bonuses, w.training_scores,
                                hist.job_switches(w.job_history), as_of)


def bonus_summary(spark: SparkSession, root: str) -> DataFrame:
    return perf.bonus_summary(_w(spark, root).bonuses)


def training_summary(spark: SparkSession, root: str) -> DataFrame:
    return perf.training_summary(_w(spark, root).training_scores)


def job_switch_count(spark: SparkSession, root: str) -> DataFrame:
    return hist.job_switch_count(_w(spark, root).job_history)


def job_switch_history(spark: SparkSession, root: str) -> DataFrame:
    return hist.job_switch_history(_w(spark, root).job_history)


def overlap_totals(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.overlap_totals(_w(spark, root).job_history, as_of)


def overlap_details(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.overlap_details(_w(spark, root).job_history, as_of)


def salary_rank(spark: SparkSession, root: str) -> DataFrame:
    return comp.salary_rank(_w(spark, root).employees)


def previous_job(spark: SparkSession, root: str) -> DataFrame:
    return (hist.switch_rows(_w(spark, root).job_history)
            .select("employee_id", "assignment_id", F.col("start_day").alias("start_date"),
                    "job_id", "prev_job_id"))


def previous_end_date(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return hist.previous_end_dates(_w(spark, root).job_history, as_of)


def order_by_overlaps(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return (hist.overlapping_jobs(_w(spark, root).job_history, as_of)
            .select("employee_id", "first_name", "last_name", "total_overlaps"))


def preview_rows(spark: SparkSession, root: str, rows: int = 20) -> DataFrame:
    w = _w(spark, root)
    return (perf.top_performers(w.employees, w.bonuses, w.training_scores)
            .orderBy("employee_id").limit(rows))
