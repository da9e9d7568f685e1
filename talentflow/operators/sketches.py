"""Distinct learners per course over any months, estimated from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.dates import iso_date, month_start
from talentflow.functions.text import cleaned

SKETCH_BITS = 14  # a standard error of about 0.8 percent, at most 16 KB a summary


def monthly_learner_sketches(training: DataFrame) -> DataFrame:
    """(course_key, month, learners): a mergeable summary of who attended each course in each month.

    Attempts count whatever their status; rows without an employee, a course
    or a valid date are left out.  A new month's rows can be appended.
    """
    rows = training.select(cleaned("course_name").alias("course_key"), month_start(iso_date("training_date")).alias("month"),
                           "employee_id").dropna()
    return rows.groupBy("course_key", "month").agg(F.hll_sketch_agg("employee_id", F.lit(SKETCH_BITS)).alias("learners"))


def learners_in_period(sketches: DataFrame, first_month, last_month) -> DataFrame:
    """(course_key, learners) from the first to the last of the given months, each named by any day in it."""
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (first_month, last_month))
    return (sketches.where(F.col("month").between(first, last)).groupBy("course_key")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("learners")))


def rolling_learners(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Distinct learners in the ``months`` months up to each month in which a course has rows."""
    present = sketches.select("course_key", F.col("month").alias("last_month")).distinct()
    later = F.sequence("month", F.add_months("month", months - 1), F.expr("interval 1 month"))
    counted_in = sketches.select("course_key", F.explode(later).alias("last_month"), "learners")
    return (counted_in.join(present, ["course_key", "last_month"]).groupBy("course_key", "last_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("learners")).alias("learners")))
