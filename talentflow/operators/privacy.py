"""Erasure of personal details of people who left long ago, and pay data that singles nobody out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import as_of_column
from talentflow.operators.compensation import DEPARTMENT_GEOGRAPHY_SQL, with_department_geography
from talentflow.operators.history import ASSIGNMENTS_SQL, leave_dates
from talentflow.operators.joins import bounded_broadcast
from talentflow.sources.workspace import checkpoint_root

KEEP_DAYS = 1095
MIN_GROUP = 5

# Check SQL: the employee master after erasure (as_of = run date).
PERSONAL_DATA_ERASURE_SQL = f"""
WITH gone AS (SELECT employee_id FROM ({ASSIGNMENTS_SQL}) GROUP BY employee_id
              HAVING COUNT(*) = COUNT(end_day) AND datediff('day', MAX(end_day), current_date) > {KEEP_DAYS})
SELECT e.* REPLACE (CASE WHEN g.employee_id IS NULL THEN first_name END AS first_name,
                    CASE WHEN g.employee_id IS NULL THEN last_name END AS last_name,
                    CASE WHEN g.employee_id IS NULL THEN email END AS email,
                    CASE WHEN g.employee_id IS NULL THEN phone_number END AS phone_number)
FROM employees e LEFT JOIN gone g ON e.employee_id = g.employee_id
"""

# Check SQL: pay rows released in groups of at least five, narrow groups first.
ANONYMOUS_PAY_EXTRACT_SQL = f"""
WITH e AS (SELECT e.department_id, region_name, job_id, salary, commission_pct
           FROM employees e LEFT JOIN ({DEPARTMENT_GEOGRAPHY_SQL}) g ON e.department_id = g.department_id
           WHERE salary IS NOT NULL),
a AS (SELECT *, COUNT(*) OVER (PARTITION BY department_id, job_id) >= {MIN_GROUP} AS free FROM e),
b AS (SELECT * REPLACE (COUNT(*) OVER (PARTITION BY region_name, job_id) >= {MIN_GROUP} AS free) FROM a WHERE NOT free),
c AS (SELECT * REPLACE (COUNT(*) OVER (PARTITION BY region_name) >= {MIN_GROUP} AS free) FROM b WHERE NOT free)
SELECT 1 AS level, department_id, region_name, job_id, salary, commission_pct FROM a WHERE free
UNION ALL SELECT 2, NULL, region_name, job_id, salary, commission_pct FROM b WHERE free
UNION ALL SELECT 3, NULL, region_name, NULL, salary, commission_pct FROM c WHERE free
"""


def _without(rows: DataFrame, gone: DataFrame, details: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``details`` set to null for the employees in ``gone``; nothing else changes."""
    marked = rows.join(gone.withColumn("_gone", F.lit(True)), "employee_id", "left")
    return marked.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c in details else c
                           for c in rows.columns])


def erase_personal_data(employees: DataFrame, history: DataFrame, as_of=None,
                        keep_days: int = KEEP_DAYS) -> tuple[DataFrame, DataFrame]:
    """(employees, history) without names and contact details of those who left over ``keep_days`` ago.

    People without history, with an open assignment or with an unusable end
    date keep their data.  Running it again changes nothing.
    """
    gone = (leave_dates(history).where(F.datediff(as_of_column(as_of), "left_on") > keep_days)
            .select("employee_id"))
    return (_without(employees, gone, ("first_name", "last_name", "email", "phone_number")),
            _without(history, gone, ("first_name", "last_name")))


def anonymous_pay(employees: DataFrame, departments: DataFrame, locations: DataFrame, countries: DataFrame,
                  regions: DataFrame, k: int = MIN_GROUP) -> DataFrame:
    """Pay of employees without names or numbers, each in a group of at least ``k`` who look alike.

    Level 1 names department, region and job; employees in smaller groups are
    grouped again by region and job (level 2) and then by region alone
    (level 3).  Who is still in a smaller group is left out, as are people
    without salary.  Null values form groups like any other.

    The levels are decided on head counts per department and job, a table that
    doesn't grow with the staff, so no group of employees is gathered anywhere.
    """
    paid = employees.where(F.col("salary").isNotNull()).select("department_id", "job_id", "salary", "commission_pct")
    heads = paid.groupBy("department_id", "job_id").agg(F.count(F.lit(1)).alias("n"))
    heads = with_department_geography(heads, departments, locations, countries, regions, columns=("region_name",))

    levels = heads.withColumn("level", F.when(F.col("n") >= k, 1))
    for level, group in ((2, ["region_name", "job_id"]), (3, ["region_name"])):
        rest = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*group))
        levels = levels.withColumn("level", F.coalesce("level", F.when(rest >= k, level)))
    checkpoint_root(employees.sparkSession)
    levels = levels.where("level is not null").select(
        F.col("department_id").alias("_department"), F.col("job_id").alias("_job"), "region_name", "level").checkpoint()
    same = F.col("department_id").eqNullSafe(F.col("_department")) & F.col("job_id").eqNullSafe(F.col("_job"))
    return paid.join(bounded_broadcast(levels), same).select(
        "level", F.when(F.col("level") == 1, F.col("department_id")).alias("department_id"), "region_name",
        F.when(F.col("level") < 3, F.col("job_id")).alias("job_id"), "salary", "commission_pct")
