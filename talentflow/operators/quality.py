"""Data-quality checks on the raw feeds and the employee master.

The feeds arrive with NULL or unknown employee numbers, junk dates and
exact repeats.  These functions report such rows, split a feed into
accepted and quarantined rows with a reason, and collapse repeats, so the
analyses downstream can be run on trusted input.

Reference checks aggregate before they join: a feed is first reduced to
one row per employee number (combined map-side), and only those distinct
numbers are anti-joined with the employee master.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import iso_date
from talentflow.functions.sqltext import iso_date_sql
from talentflow.sources.workspace import checkpoint_root

# Check SQL: unknown or missing references in the feeds and the employee master.
REFERENCE_VALIDATION_SQL = """
WITH feed AS (
  SELECT 'bonuses' AS source, employee_id FROM bonuses
  UNION ALL SELECT 'training_scores', employee_id FROM training_scores),
f AS (
  SELECT source,
         CASE WHEN employee_id IS NULL THEN 'null_employee' ELSE 'unknown_employee' END AS problem,
         CAST(employee_id AS VARCHAR) AS bad_value
  FROM feed WHERE employee_id IS NULL
     OR employee_id NOT IN (SELECT employee_id FROM employees)),
d AS (
  SELECT 'employees' AS source, 'unknown_department' AS problem,
         CAST(department_id AS VARCHAR) AS bad_value
  FROM employees WHERE department_id IS NOT NULL
   AND department_id NOT IN (SELECT department_id FROM departments)),
j AS (
  SELECT 'employees' AS source, 'unknown_job' AS problem, job_id AS bad_value
  FROM employees WHERE job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs))
SELECT source, problem, bad_value, CAST(COUNT(*) AS BIGINT) AS row_count
FROM (SELECT * FROM f UNION ALL SELECT * FROM d UNION ALL SELECT * FROM j)
GROUP BY source, problem, bad_value
"""

# Check SQL: every bonus row with the first failing check as reason.
BONUS_QUARANTINE_SQL = """
SELECT b.employee_id, b.bonus_amount, b.bonus_date, b.performance_rating, b.ingested_at,
       CASE WHEN b.employee_id IS NULL THEN 'null_employee'
            WHEN e.employee_id IS NULL THEN 'unknown_employee'
            WHEN b.bonus_amount IS NULL THEN 'null_amount'
            WHEN b.bonus_date IS NULL THEN 'null_date'
            WHEN b.performance_rating IS NULL THEN 'null_rating' END AS reason
FROM bonuses b LEFT JOIN (SELECT employee_id FROM employees) e ON b.employee_id = e.employee_id
"""

# Check SQL: every training row with its parsed date and the first failing check.
TRAINING_QUARANTINE_SQL = f"""
SELECT t.employee_id, t.training_score, t.training_date, t.course_name, t.completion_status,
       t.ingested_at, {iso_date_sql('t.training_date')} AS training_day,
       CASE WHEN t.employee_id IS NULL THEN 'null_employee'
            WHEN e.employee_id IS NULL THEN 'unknown_employee'
            WHEN {iso_date_sql('t.training_date')} IS NULL THEN 'bad_date'
            WHEN t.completion_status IS NULL THEN 'null_status'
            WHEN t.training_score < 0 OR t.training_score > 100 THEN 'score_out_of_range'
       END AS reason
FROM training_scores t
LEFT JOIN (SELECT employee_id FROM employees) e ON t.employee_id = e.employee_id
"""

# Check SQL: employee master records failing at least one check.
EMPLOYEE_RECORD_CHECKS_SQL = f"""
WITH e AS (
  SELECT *, lower(trim(email)) AS norm_email FROM employees),
shared AS (
  SELECT norm_email FROM e WHERE norm_email IS NOT NULL GROUP BY norm_email HAVING COUNT(*) > 1),
c AS (
  SELECT e.employee_id,
         {iso_date_sql('e.hire_date')} IS NULL AS bad_hire_date,
         e.salary IS NULL AS null_salary,
         (e.email IS NULL OR e.email <> e.norm_email
          OR NOT regexp_full_match(e.email, '[^@]+@[^@]+')) AS bad_email,
         s.norm_email IS NOT NULL AS shared_email,
         (e.manager_id IS NOT NULL AND (e.manager_id = e.employee_id OR m.employee_id IS NULL))
           AS bad_manager
  FROM e LEFT JOIN shared s ON e.norm_email = s.norm_email
  LEFT JOIN (SELECT employee_id FROM employees) m ON e.manager_id = m.employee_id)
SELECT * FROM c WHERE bad_hire_date OR null_salary OR bad_email OR shared_email OR bad_manager
"""

# Check SQL: assignments failing at least one check.
JOB_HISTORY_CHECKS_SQL = f"""
WITH r AS (
  SELECT assignment_id, ANY_VALUE(employee_id) AS employee_id, ANY_VALUE(job_id) AS job_id,
         ANY_VALUE(start_date) AS start_date, ANY_VALUE(end_date) AS end_date,
         COUNT(*) AS n
  FROM job_history GROUP BY assignment_id),
p AS (
  SELECT *, {iso_date_sql('start_date')} AS s, {iso_date_sql('end_date')} AS e FROM r),
q AS (
  SELECT *, COUNT(*) OVER (PARTITION BY employee_id, s) AS same_s FROM p),
c AS (
  SELECT q.assignment_id, q.employee_id,
         q.s IS NULL AS bad_start,
         (q.end_date IS NOT NULL AND q.e IS NULL) AS bad_end,
         COALESCE(q.e < q.s, FALSE) AS end_before_start,
         q.n > 1 AS repeated,
         (q.s IS NOT NULL AND q.same_s > 1) AS same_start,
         (q.job_id IS NOT NULL AND j.job_id IS NULL) AS unknown_job
  FROM q LEFT JOIN jobs j ON q.job_id = j.job_id)
SELECT * FROM c
WHERE bad_start OR bad_end OR end_before_start OR repeated OR same_start OR unknown_job
"""


def _audit_sql(table: str, column: str) -> str:
    parsed = iso_date_sql(column)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(COUNT(*) AS BIGINT) AS total_rows, "
            f"CAST(COUNT(*) - COUNT({column}) AS BIGINT) AS null_rows, "
            f"CAST(COUNT({parsed}) AS BIGINT) AS valid_rows, "
            f"CAST(COUNT({column}) - COUNT({parsed}) AS BIGINT) AS bad_rows, "
            f"MIN({parsed}) AS min_date, MAX({parsed}) AS max_date FROM {table}")


# Check SQL: null, valid and unusable values of every text date column.
DATE_PARSE_AUDIT_SQL = " UNION ALL ".join([
    _audit_sql("employees", "hire_date"),
    _audit_sql("training_scores", "training_date"),
    _audit_sql("job_history", "start_date"),
    _audit_sql("job_history", "end_date"),
])

# Check SQL: distinct bonus rows with their number of copies.
DEDUP_BONUSES_SQL = """
SELECT employee_id, bonus_amount, bonus_date, performance_rating, ingested_at,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM bonuses
GROUP BY employee_id, bonus_amount, bonus_date, performance_rating, ingested_at
"""

# Check SQL: distinct training rows with their number of copies.
DEDUP_TRAINING_SQL = """
SELECT employee_id, training_score, training_date, course_name, completion_status, ingested_at,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM training_scores
GROUP BY employee_id, training_score, training_date, course_name, completion_status, ingested_at
"""

BONUS_COLUMNS = ["employee_id", "bonus_amount", "bonus_date", "performance_rating", "ingested_at"]
TRAINING_COLUMNS = ["employee_id", "training_score", "training_date", "course_name",
                    "completion_status", "ingested_at"]


def _employee_ids(employees: DataFrame, flag: str) -> DataFrame:
    return employees.select("employee_id", F.lit(True).alias(flag))


def _feed_reference_problems(feed: DataFrame, source: str, employees: DataFrame) -> DataFrame:
    per_id = feed.groupBy("employee_id").agg(F.count(F.lit(1)).alias("row_count"))
    nulls = per_id.where(F.col("employee_id").isNull()).select(
        F.lit(source).alias("source"), F.lit("null_employee").alias("problem"),
        F.lit(None).cast("string").alias("bad_value"), "row_count")
    unknown = (per_id.where(F.col("employee_id").isNotNull())
               .join(employees.select("employee_id"), "employee_id", "left_anti")
               .select(F.lit(source).alias("source"), F.lit("unknown_employee").alias("problem"),
                       F.col("employee_id").cast("string").alias("bad_value"), "row_count"))
    return nulls.unionByName(unknown)


def reference_validation(bonuses: DataFrame, training: DataFrame, employees: DataFrame,
                         departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Feed and employee rows whose employee, department or job reference is missing or unknown.

    One row per (source, problem, bad value) with the number of rows.
    NULL departments and jobs on an employee are allowed.
    """
    parts = [_feed_reference_problems(bonuses, "bonuses", employees),
             _feed_reference_problems(training, "training_scores", employees)]
    dept = (employees.where(F.col("department_id").isNotNull())
            .groupBy("department_id").agg(F.count(F.lit(1)).alias("row_count"))
            .join(departments.select("department_id"), "department_id", "left_anti")
            .select(F.lit("employees").alias("source"), F.lit("unknown_department").alias("problem"),
                    F.col("department_id").cast("string").alias("bad_value"), "row_count"))
    job = (employees.where(F.col("job_id").isNotNull())
           .groupBy("job_id").agg(F.count(F.lit(1)).alias("row_count"))
           .join(jobs.select("job_id"), "job_id", "left_anti")
           .select(F.lit("employees").alias("source"), F.lit("unknown_job").alias("problem"),
                   F.col("job_id").alias("bad_value"), "row_count"))
    out = parts[0]
    for p in parts[1:] + [dept, job]:
        out = out.unionByName(p)
    return out


def bonus_quarantine(bonuses: DataFrame, employees: DataFrame) -> DataFrame:
    """Every bonus row (repeats kept) with the first failing check as ``reason`` (NULL = accepted).

    Checks in order: NULL employee, unknown employee, NULL amount, NULL date,
    NULL rating.  Spelling of the rating and negative amounts are accepted.
    """
    known = _employee_ids(employees, "_known")
    reason = (F.when(F.col("employee_id").isNull(), "null_employee")
              .when(F.col("_known").isNull(), "unknown_employee")
              .when(F.col("bonus_amount").isNull(), "null_amount")
              .when(F.col("bonus_date").isNull(), "null_date")
              .when(F.col("performance_rating").isNull(), "null_rating"))
    return (bonuses.select(*BONUS_COLUMNS).join(known, "employee_id", "left")
            .select(*BONUS_COLUMNS, reason.alias("reason")))


def training_quarantine(training: DataFrame, employees: DataFrame) -> DataFrame:
    """Every training row with ``training_day`` (parsed date) and the first failing check.

    Checks in order: NULL employee, unknown employee, unusable date, NULL
    status, score outside 0-100 (NULL scores pass).
    """
    known = _employee_ids(employees, "_known")
    day = iso_date("training_date")
    reason = (F.when(F.col("employee_id").isNull(), "null_employee")
              .when(F.col("_known").isNull(), "unknown_employee")
              .when(F.col("training_day").isNull(), "bad_date")
              .when(F.col("completion_status").isNull(), "null_status")
              .when((F.col("training_score") < 0) | (F.col("training_score") > 100),
                    "score_out_of_range"))
    return (training.select(*TRAINING_COLUMNS).join(known, "employee_id", "left")
            .withColumn("training_day", day)
            .select(*TRAINING_COLUMNS, "training_day", reason.alias("reason")))


def write_split(checked: DataFrame, accepted_path: str, quarantine_path: str,
                mode: str = "errorifexists") -> None:
    """Write accepted rows (NULL reason, reason column dropped) and quarantined rows to two tables.

    By default an existing table at either path is an error; pass
    ``mode="overwrite"`` to replace it.

    The checked rows are materialised once (checkpoint to the shared
    folder) so both writes see the same rows even if a task is retried.
    """
    checkpoint_root(checked.sparkSession)
    pinned = checked.checkpoint(eager=True)
    pinned.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(accepted_path)
    pinned.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)


def read_split(spark, accepted_path: str, quarantine_path: str, columns) -> DataFrame:
    """Both tables of a split read back as one frame with ``reason`` (NULL for accepted rows)."""
    accepted = spark.read.parquet(accepted_path).withColumn("reason", F.lit(None).cast("string"))
    quarantined = spark.read.parquet(quarantine_path)
    return accepted.select(*columns).unionByName(quarantined.select(*columns))


def employee_record_checks(employees: DataFrame) -> DataFrame:
    """Employees failing at least one master-data check, one boolean per check."""
    e = employees.select("employee_id", "hire_date", "salary", "email", "manager_id",
                         F.lower(F.trim("email")).alias("norm_email"))
    shared = (e.where(F.col("norm_email").isNotNull()).groupBy("norm_email")
              .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
              .select("norm_email", F.lit(True).alias("_shared")))
    managers = employees.select(F.col("employee_id").alias("manager_id"),
                                F.lit(True).alias("_manager_known"))
    checks = (e.join(shared, "norm_email", "left").join(managers, "manager_id", "left")
              .select("employee_id",
                      iso_date("hire_date").isNull().alias("bad_hire_date"),
                      F.col("salary").isNull().alias("null_salary"),
                      (F.col("email").isNull() | (F.col("email") != F.col("norm_email"))
                       | ~F.col("email").rlike("^[^@]+@[^@]+$")).alias("bad_email"),
                      F.coalesce(F.col("_shared"), F.lit(False)).alias("shared_email"),
                      (F.col("manager_id").isNotNull()
                       & ((F.col("manager_id") == F.col("employee_id"))
                          | F.col("_manager_known").isNull())).alias("bad_manager")))
    flags = ["bad_hire_date", "null_salary", "bad_email", "shared_email", "bad_manager"]
    any_flag = F.col(flags[0])
    for f in flags[1:]:
        any_flag = any_flag | F.col(f)
    return checks.where(any_flag)


def job_history_checks(history: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assignments with unusable dates, reversed periods, copies, same-day starts or unknown jobs."""
    per_assignment = (history.groupBy("employee_id", "assignment_id")
                      .agg(F.count(F.lit(1)).alias("_rows"), F.first("job_id").alias("job_id"),
                           F.first("start_date").alias("start_date"),
                           F.first("end_date").alias("end_date"))
                      .withColumn("_s", iso_date("start_date"))
                      .withColumn("_e", iso_date("end_date")))
    same_day = (per_assignment.where(F.col("_s").isNotNull())
                .groupBy("employee_id", "_s").agg(F.count(F.lit(1)).alias("_same"))
                .where(F.col("_same") > 1).select("employee_id", "_s", F.lit(True).alias("_dup_start")))
    known_jobs = jobs.select("job_id", F.lit(True).alias("_job_known"))
    checks = (per_assignment.join(same_day, ["employee_id", "_s"], "left")
              .join(known_jobs, "job_id", "left")
              .select("assignment_id", "employee_id",
                      F.col("_s").isNull().alias("bad_start"),
                      (F.col("end_date").isNotNull() & F.col("_e").isNull()).alias("bad_end"),
                      F.coalesce(F.col("_e") < F.col("_s"), F.lit(False)).alias("end_before_start"),
                      (F.col("_rows") > 1).alias("repeated"),
                      F.coalesce(F.col("_dup_start"), F.lit(False)).alias("same_start"),
                      (F.col("job_id").isNotNull() & F.col("_job_known").isNull())
                      .alias("unknown_job")))
    flags = ["bad_start", "bad_end", "end_before_start", "repeated", "same_start", "unknown_job"]
    any_flag = F.col(flags[0])
    for f in flags[1:]:
        any_flag = any_flag | F.col(f)
    return checks.where(any_flag)


def _audit(df: DataFrame, table: str, column: str) -> DataFrame:
    parsed = iso_date(column)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col(column).isNull()).alias("null_rows"),
        F.count(parsed).alias("valid_rows"),
        F.count_if(F.col(column).isNotNull() & parsed.isNull()).alias("bad_rows"),
        F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date"),
    ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")


def date_parse_audit(employees: DataFrame, training: DataFrame, history: DataFrame) -> DataFrame:
    """Null, valid and unusable counts and the valid range of every text date column."""
    return (_audit(employees, "employees", "hire_date")
            .unionByName(_audit(training, "training_scores", "training_date"))
            .unionByName(_audit(history, "job_history", "start_date"))
            .unionByName(_audit(history, "job_history", "end_date")))


def collapse_repeats(feed: DataFrame, columns) -> DataFrame:
    """One row per distinct row over ``columns`` (NULLs equal) with its number of ``copies``."""
    return feed.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def dedup_bonuses(bonuses: DataFrame) -> DataFrame:
    """Distinct bonus rows with their number of copies."""
    return collapse_repeats(bonuses, BONUS_COLUMNS)


def dedup_training(training: DataFrame) -> DataFrame:
    """Distinct training rows with their number of copies."""
    return collapse_repeats(training, TRAINING_COLUMNS)
