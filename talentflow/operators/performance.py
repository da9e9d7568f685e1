"""Performance analyses: bonus and training summaries and the composite score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.ratings import rating_points
from talentflow.functions.sqltext import rating_points_sql
from talentflow.functions.text import is_completed_exact

# Check SQL: top performers recomputed from the raw tables.
TOP_PERFORMERS_SQL = f"""
WITH b AS (
  SELECT employee_id, SUM(bonus_amount) AS total_bonus,
         AVG({rating_points_sql()}) AS performance_score
  FROM bonuses WHERE employee_id IS NOT NULL GROUP BY employee_id),
t AS (
  SELECT employee_id, AVG(training_score) AS avg_training_score
  FROM training_scores
  WHERE completion_status = 'Completed' AND employee_id IS NOT NULL GROUP BY employee_id)
SELECT e.employee_id, e.first_name, e.last_name, e.department_id, e.job_id,
       b.total_bonus, t.avg_training_score, b.performance_score,
       b.performance_score * 0.4 + t.avg_training_score * 0.6 AS composite_score
FROM employees e JOIN b ON e.employee_id = b.employee_id JOIN t ON e.employee_id = t.employee_id
"""

TOP_PERFORMER_COLUMNS = ["employee_id", "first_name", "last_name", "department_id", "job_id",
                         "total_bonus", "avg_training_score", "performance_score",
                         "composite_score"]


def bonus_summary(bonuses: DataFrame) -> DataFrame:
    """Per employee: sum of bonus amounts and mean rating points over all award rows.

    Aggregated before any join, so Spark combines rows map-side and only
    one row per employee and task crosses the shuffle.
    """
    return (bonuses.where(F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.sum("bonus_amount").alias("total_bonus"),
                 F.avg(rating_points("performance_rating")).alias("performance_score")))


def training_summary(training: DataFrame) -> DataFrame:
    """Per employee: mean score over rows whose status is exactly ``Completed`` (NULL scores skipped)."""
    return (training.where(is_completed_exact("completion_status")
                           & F.col("employee_id").isNotNull())
            .groupBy("employee_id")
            .agg(F.avg("training_score").alias("avg_training_score")))


def composite_score(performance: str = "performance_score", training: str = "avg_training_score",
                    weights=(0.4, 0.6)):
    """Weighted sum of rating points and mean training score (unscaled, unrounded)."""
    return F.col(performance) * weights[0] + F.col(training) * weights[1]


def top_performers(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                   weights=(0.4, 0.6), extra_columns=()) -> DataFrame:
    """Employees with at least one bonus and one completed course, scored.

    Feed rows for NULL or unknown employees drop out in the inner joins.
    ``extra_columns`` carries further ``employees`` columns through (used by
    retention, which needs the hire date).
    """
    emp = employees.select("employee_id", "first_name", "last_name", "department_id", "job_id",
                           *extra_columns)
    return (emp.join(bonus_summary(bonuses), "employee_id")
            .join(training_summary(training), "employee_id")
            .withColumn("composite_score", composite_score(weights=weights))
            .select(*TOP_PERFORMER_COLUMNS, *extra_columns))


def rating_rows(bonuses: DataFrame) -> DataFrame:
    """Every bonus row (repeats kept) with its rating points."""
    return bonuses.select("employee_id", "performance_rating",
                          rating_points("performance_rating").alias("points"))


def completed_training(training: DataFrame) -> DataFrame:
    """Training rows whose status is exactly ``Completed``."""
    return training.where(is_completed_exact("completion_status"))


def performance_inputs(employees: DataFrame, bonuses: DataFrame, training: DataFrame) -> DataFrame:
    """Employees with both summaries (inner joins): bonus total, rating mean, training mean."""
    return (employees.select("employee_id")
            .join(bonus_summary(bonuses), "employee_id")
            .join(training_summary(training), "employee_id")
            .select("employee_id", "total_bonus", "performance_score", "avg_training_score"))


def composite_scores(bonuses: DataFrame, training: DataFrame, weights=(0.4, 0.6)) -> DataFrame:
    """Composite score of every employee number present in both summaries."""
    return (bonus_summary(bonuses).join(training_summary(training), "employee_id")
            .select("employee_id", "performance_score", "avg_training_score",
                    composite_score(weights=weights).alias("composite_score")))
