"""Retention score from performance, training, tenure and job stability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import as_of_column, iso_date
from talentflow.functions.sqltext import iso_date_sql, months_between_sql, round_half_up_sql
from talentflow.operators.history import JOB_SWITCHES_SQL
from talentflow.operators.performance import TOP_PERFORMERS_SQL
from talentflow.operators.history import job_switches as job_switches_of
from talentflow.operators.performance import top_performers
from talentflow.sources.workspace import checkpoint_root

_RETENTION_SCORE_SQL = round_half_up_sql(
    "normalized_performance * 0.3 + normalized_training * 0.3"
    " + normalized_tenure * 0.2 + (1.0 - normalized_job_switches) * 0.2", 2)

# Check SQL: tenure, switch count and performance of every top performer (as_of = run date).
RETENTION_INPUTS_SQL = f"""
WITH tp AS ({TOP_PERFORMERS_SQL}),
js AS ({JOB_SWITCHES_SQL})
SELECT tp.employee_id, tp.avg_training_score, tp.performance_score,
       {months_between_sql('current_date', iso_date_sql('e.hire_date'))} AS tenure_months,
       CAST(COALESCE(js.job_switches, 0) AS BIGINT) AS job_switches
FROM tp JOIN employees e ON tp.employee_id = e.employee_id
LEFT JOIN js ON tp.employee_id = js.employee_id
"""

# Check SQL: the four normalized retention terms and the score.
RETENTION_COMPONENTS_SQL = f"""
WITH r AS ({RETENTION_INPUTS_SQL}),
m AS (SELECT MAX(tenure_months) AS mt, MAX(job_switches) AS ms FROM r),
n AS (SELECT r.*, performance_score / 5.0 AS normalized_performance,
             avg_training_score / 100.0 AS normalized_training,
             CASE WHEN m.mt <> 0 THEN tenure_months / m.mt END AS normalized_tenure,
             CASE WHEN m.ms <> 0 THEN CAST(job_switches AS DOUBLE) / m.ms END
               AS normalized_job_switches
      FROM r CROSS JOIN m)
SELECT *, {_RETENTION_SCORE_SQL} AS retention_score FROM n
"""

# Check SQL: retention score of every top performer (as_of = run date).
RETENTION_METRICS_SQL = f"""
SELECT employee_id, avg_training_score, performance_score, job_switches, tenure_months,
       retention_score
FROM ({RETENTION_COMPONENTS_SQL})
"""

RETENTION_COLUMNS = ["employee_id", "avg_training_score", "performance_score", "job_switches",
                     "tenure_months", "retention_score"]


def tenure_months(hire_date: str = "hire_date", as_of=None):
    """Fractional months from the hire date (text) to ``as_of``, Spark's month rule, 8 places."""
    return F.months_between(as_of_column(as_of), iso_date(hire_date), True)


def retention_inputs(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                     switches: DataFrame, as_of=None,
                     performers: DataFrame | None = None) -> DataFrame:
    """Tenure, switch count and performance of every top performer (switches default to 0)."""
    if performers is None:
        perf = top_performers(employees, bonuses, training, extra_columns=("hire_date",))
    else:
        perf = performers.join(employees.select("employee_id", "hire_date"), "employee_id")
    return (perf.select("employee_id", "avg_training_score", "performance_score",
                        tenure_months("hire_date", as_of).alias("tenure_months"))
            .join(switches.select("employee_id", "job_switches"), "employee_id", "left")
            .withColumn("job_switches", F.coalesce(F.col("job_switches"), F.lit(0).cast("long"))))


def retention_components(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                         history: DataFrame | None = None, switches: DataFrame | None = None,
                         as_of=None, weights=(0.3, 0.3, 0.2, 0.2),
                         zero_max_ratio: float | None = None,
                         performers: DataFrame | None = None) -> DataFrame:
    """Retention inputs, their four normalized terms and the score, per top performer.

    ``retention_score`` =
    ``round(w0*perf/5 + w1*training/100 + w2*tenure/max(tenure) + w3*(1 - switches/max(switches)), 2)``,
    where the maxima are taken over the result rows.  Switches come from
    ``switches`` (a :func:`job_switches` result) or are computed from
    ``history``; an employee without history has 0.  A NULL term or a zero
    maximum gives a NULL score unless ``zero_max_ratio`` supplies the
    ratio to use for a zero maximum.  ``performers`` may pass an already
    computed :func:`top_performers` result.  The per-employee rows are
    checkpointed once, so the feeds are read a single time; both maxima then
    come from one scalar subquery over those rows, a partial/final aggregate
    whose one row is inlined into the plan, so no unpartitioned window
    gathers the rows in one task.
    """
    if switches is None:
        if history is None:
            raise ValueError("pass the assignment history or a job_switches result")
        switches = job_switches_of(history)
    rows = retention_inputs(employees, bonuses, training, switches, as_of, performers)
    # One row per qualifying employee, read twice (maxima, scores): materialise it so the
    # feeds are scanned once.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    maxima = rows.select(F.struct(F.max("tenure_months").alias("tenure"),
                                  F.max("job_switches").alias("switches"))).scalar()
    max_tenure, max_switches = maxima["tenure"], maxima["switches"]

    def ratio(num, den):
        r = F.try_divide(F.col(num), den)
        if zero_max_ratio is not None:
            r = F.when(den == 0, F.lit(zero_max_ratio)).otherwise(r)
        return r

    parts = rows.select(
        "*",
        (F.col("performance_score") / F.lit(5.0)).alias("normalized_performance"),
        (F.col("avg_training_score") / F.lit(100.0)).alias("normalized_training"),
        ratio("tenure_months", max_tenure).alias("normalized_tenure"),
        ratio("job_switches", max_switches).alias("normalized_job_switches"))
    score = (F.col("normalized_performance") * weights[0]
             + F.col("normalized_training") * weights[1]
             + F.col("normalized_tenure") * weights[2]
             + (F.lit(1.0) - F.col("normalized_job_switches")) * weights[3])
    return parts.withColumn("retention_score", F.round(score, 2))


def retention_metrics(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                      history: DataFrame | None = None, switches: DataFrame | None = None,
                      as_of=None, weights=(0.3, 0.3, 0.2, 0.2),
                      zero_max_ratio: float | None = None,
                      performers: DataFrame | None = None) -> DataFrame:
    """Retention score for every top performer; see :func:`retention_components`."""
    return retention_components(employees, bonuses, training, history, switches, as_of, weights,
                                zero_max_ratio, performers).select(*RETENTION_COLUMNS)
