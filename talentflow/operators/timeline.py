"""One timeline per employee from an assignment history with overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.operators.history import ASSIGNMENTS_SQL, distinct_assignments

# Check SQL: which assignment is in force from each day on which one starts or has just ended.
ASSIGNMENT_TIMELINE_SQL = f"""
WITH a AS (SELECT DISTINCT employee_id, assignment_id, job_id, start_day, end_day FROM ({ASSIGNMENTS_SQL})
           WHERE start_day IS NOT NULL AND (end_day IS NULL OR end_day >= start_day)),
p AS (SELECT employee_id, start_day AS day FROM a UNION SELECT employee_id, end_day + 1 FROM a WHERE end_day IS NOT NULL),
held AS (SELECT p.employee_id, p.day, a.assignment_id, a.job_id, a.start_day FROM p LEFT JOIN a
         ON a.employee_id IS NOT DISTINCT FROM p.employee_id AND a.start_day <= p.day
            AND (a.end_day IS NULL OR a.end_day >= p.day)
         QUALIFY ROW_NUMBER() OVER (PARTITION BY p.employee_id, p.day
                                    ORDER BY a.start_day DESC, a.assignment_id DESC NULLS LAST,
                                             a.end_day DESC NULLS LAST, a.job_id DESC NULLS LAST) = 1),
changes AS (SELECT * FROM held
            QUALIFY (assignment_id, start_day, job_id) IS DISTINCT FROM
                    LAG((assignment_id, start_day, job_id)) OVER (PARTITION BY employee_id ORDER BY day)),
runs AS (SELECT *, LEAD(day) OVER (PARTITION BY employee_id ORDER BY day) - 1 AS valid_to FROM changes)
SELECT employee_id, assignment_id, job_id, day AS valid_from, CAST(valid_to AS DATE) AS valid_to
FROM runs WHERE start_day IS NOT NULL
"""


def assignment_timeline(history: DataFrame) -> DataFrame:
    """(employee_id, assignment_id, job_id, valid_from, valid_to) with at most one row per employee and day.

    An assignment covers its start, its end and the days between; an open one
    never ends.  In force is the covering assignment that started last, then
    that with the greatest number.  One that a later, shorter assignment
    interrupts gives two rows.  Assignments without a usable start or with an
    end before it cover nothing; days without assignment have no row.

    What is in force can only change where an assignment starts or on the day
    after one ends, so only those days are looked at.  An employee's history is
    held as one list, and all steps share one partitioning by employee.
    """
    covering = (distinct_assignments(history, ("job_id", "start_date", "end_date"))
                .where("start_day is not null and (end_day is null or end_day >= start_day)"))
    held = F.struct("start_day", "assignment_id", "end_day", "job_id")
    people = covering.groupBy("employee_id").agg(F.collect_list(held).alias("held"))
    ends = F.filter(F.col("held.end_day"), lambda day: day.isNotNull())
    days = F.array_union(F.col("held.start_day"), F.transform(ends, lambda day: F.date_add(day, 1)))
    in_force = F.expr("array_max(filter(held, a -> a.start_day <= day and (a.end_day is null or a.end_day >= day)))")
    order = Window.partitionBy("employee_id").orderBy("day")
    found = people.select("employee_id", "held", F.explode(days).alias("day")).select(
        "employee_id", "day", in_force.alias("now"))
    same = [F.col(f"now.{c}").eqNullSafe(F.lag(f"now.{c}").over(order)) for c in ("start_day", "assignment_id", "job_id")]
    changes = found.withColumn("same", same[0] & same[1] & same[2]).where(~F.col("same"))
    return (changes.withColumn("valid_to", F.date_sub(F.lead("day").over(order), 1)).where("now is not null")
            .select("employee_id", "now.assignment_id", "now.job_id", F.col("day").alias("valid_from"), "valid_to"))
