"""Top performer results published before all of their feed rows had arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import iso_date
from talentflow.functions.ratings import rating_points
from talentflow.functions.sqltext import iso_date_sql, rating_points_sql
from talentflow.operators.bonuses import utc_date
from talentflow.operators.performance import completed_training, composite_score

PERIOD_END = "2025-12-31"
PUBLISHED_ON = "2026-01-31"

_SCORED_SQL = f"""
SELECT employee_id, total_bonus, points * 0.4 + score * 0.6 AS composite
FROM (SELECT employee_id, SUM(bonus_amount) AS total_bonus, AVG({rating_points_sql()}) AS points
      FROM b WHERE {{when}} GROUP BY employee_id)
JOIN (SELECT employee_id, AVG(training_score) AS score FROM t WHERE {{when}} GROUP BY employee_id) USING (employee_id)
"""

# Check SQL: both versions computed one after the other, with the default dates.
TOP_PERFORMERS_RESTATEMENT_SQL = f"""
WITH b AS (SELECT *, COALESCE(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) <= DATE '{PUBLISHED_ON}', FALSE) AS in_time
           FROM bonuses WHERE bonus_date <= DATE '{PERIOD_END}'),
t AS (SELECT *, COALESCE(CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) <= DATE '{PUBLISHED_ON}', FALSE) AS in_time
      FROM training_scores
      WHERE {iso_date_sql('training_date')} <= DATE '{PERIOD_END}' AND completion_status = 'Completed'),
late AS (SELECT employee_id, COUNT(*) AS late_rows
         FROM (SELECT employee_id, in_time FROM b UNION ALL SELECT employee_id, in_time FROM t)
         WHERE NOT in_time GROUP BY employee_id)
SELECT e.employee_id, late_rows, p.total_bonus AS published_bonus, p.composite AS published_score,
       r.total_bonus AS restated_bonus, r.composite AS restated_score
FROM employees e JOIN late ON late.employee_id = e.employee_id
JOIN ({_SCORED_SQL.format(when='TRUE')}) r ON r.employee_id = e.employee_id
LEFT JOIN ({_SCORED_SQL.format(when='in_time')}) p ON p.employee_id = e.employee_id
"""


def restated_top_performers(employees: DataFrame, bonuses: DataFrame, training: DataFrame,
                            period_end: str = PERIOD_END, published_on: str = PUBLISHED_ON) -> DataFrame:
    """Employees whose published figures rest on incomplete data, with the published and the restated ones.

    Both versions cover awards and completed courses up to ``period_end``.
    The published one knows only rows loaded by ``published_on`` (UTC); rows
    without a load time count as late.  ``late_rows`` counts the rows that were
    missing, repeats included.  The published figures are null for an employee
    who could not be scored then.

    Each feed is read once: one aggregate per employee holds both versions.
    """
    end, in_time = F.lit(period_end).cast("date"), F.coalesce(
        utc_date("ingested_at") <= F.lit(published_on).cast("date"), F.lit(False))
    points, known = rating_points("performance_rating"), F.col("in_time")
    late = F.count_if(~known)
    awards = (bonuses.where(F.col("employee_id").isNotNull() & (F.col("bonus_date") <= end))
              .withColumn("in_time", in_time).groupBy("employee_id")
              .agg(late.alias("late_awards"), F.max("in_time").alias("award_known"),
                   F.sum("bonus_amount").alias("restated_bonus"), F.avg(points).alias("restated_points"),
                   F.sum(F.when(known, F.col("bonus_amount"))).alias("published_bonus"),
                   F.avg(F.when(known, points)).alias("published_points")))
    courses = (completed_training(training).where(F.col("employee_id").isNotNull() & (iso_date("training_date") <= end))
               .withColumn("in_time", in_time).groupBy("employee_id")
               .agg(late.alias("late_courses"), F.max("in_time").alias("course_known"),
                    F.avg("training_score").alias("restated_training"),
                    F.avg(F.when(known, F.col("training_score"))).alias("published_training")))
    both_known = F.col("award_known") & F.col("course_known")
    return (employees.select("employee_id").join(awards, "employee_id").join(courses, "employee_id")
            .withColumn("late_rows", F.col("late_awards") + F.col("late_courses")).where("late_rows > 0")
            .select("employee_id", "late_rows", F.when(both_known, F.col("published_bonus")).alias("published_bonus"),
                    F.when(both_known, composite_score("published_points", "published_training"))
                    .alias("published_score"),
                    "restated_bonus", composite_score("restated_points", "restated_training").alias("restated_score")))
