"""Bonus-feed analyses: rating mix, yearly totals, running totals, trends and lateness.

Feed-wide aggregates are reduced per (employee, period) first, where Spark
combines rows map-side, and only then joined to the employee master, so
the joins move one row per employee and period instead of raw awards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.ratings import rating_points
from talentflow.functions.sqltext import iso_date_sql, rating_points_sql
from talentflow.operators.history import assignment_periods
from talentflow.operators.scans import keyed_running

# Check SQL: rating points per award year with their share of the year's rows.
RATING_DISTRIBUTION_SQL = f"""
WITH r AS (SELECT CAST(year(bonus_date) AS INTEGER) AS bonus_year,
                  {rating_points_sql()} AS points FROM bonuses)
SELECT bonus_year, points, CAST(COUNT(*) AS BIGINT) AS row_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY bonus_year) AS share
FROM r GROUP BY bonus_year, points
"""

# Check SQL: bonus totals per department and award year.
BONUS_BY_YEAR_SQL = """
SELECT e.department_id, CAST(year(b.bonus_date) AS INTEGER) AS bonus_year,
       CAST(COUNT(*) AS BIGINT) AS awards, CAST(COUNT(DISTINCT b.employee_id) AS BIGINT) AS recipients,
       SUM(b.bonus_amount) AS total_bonus
FROM bonuses b JOIN employees e ON b.employee_id = e.employee_id
GROUP BY e.department_id, year(b.bonus_date)
"""

# Check SQL: cumulative bonus per employee on every bonus row.
BONUS_RUNNING_TOTAL_SQL = """
SELECT employee_id, bonus_date, ingested_at, bonus_amount,
       SUM(bonus_amount) OVER (PARTITION BY employee_id
                               ORDER BY bonus_date ASC NULLS FIRST, ingested_at
                               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_bonus
FROM bonuses WHERE employee_id IS NOT NULL
"""

# Check SQL: mean rating points per employee and year with change from the prior award year.
RATING_TREND_SQL = f"""
WITH y AS (
  SELECT employee_id, CAST(year(bonus_date) AS INTEGER) AS bonus_year,
         AVG({rating_points_sql()}) AS mean_points
  FROM bonuses WHERE employee_id IS NOT NULL AND bonus_date IS NOT NULL
  GROUP BY employee_id, year(bonus_date))
SELECT employee_id, bonus_year, mean_points,
       LAG(bonus_year) OVER w AS prev_year,
       mean_points - LAG(mean_points) OVER w AS change
FROM y WINDOW w AS (PARTITION BY employee_id ORDER BY bonus_year)
"""

# Check SQL: yearly bonus total relative to base salary.
BONUS_TO_SALARY_SQL = """
SELECT b.employee_id, CAST(year(b.bonus_date) AS INTEGER) AS bonus_year,
       SUM(b.bonus_amount) AS bonus_total, ANY_VALUE(e.salary) AS salary,
       SUM(b.bonus_amount) / ANY_VALUE(e.salary) AS ratio
FROM bonuses b JOIN employees e ON b.employee_id = e.employee_id
WHERE e.salary > 0 AND b.bonus_date IS NOT NULL
GROUP BY b.employee_id, year(b.bonus_date)
"""

# Check SQL: on-time and late bonus rows per award month.
LATE_BONUS_ROWS_SQL = """
WITH d AS (
  SELECT date_trunc('month', bonus_date)::DATE AS award_month,
         CAST(datediff('day', bonus_date, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS INTEGER)
           AS delay_days
  FROM bonuses WHERE bonus_date IS NOT NULL)
SELECT award_month, CAST(COUNT(*) AS BIGINT) AS total_rows,
       CAST(COUNT(*) FILTER (WHERE delay_days > 30) AS BIGINT) AS late_rows,
       MAX(delay_days) AS max_delay_days,
       COUNT(*) FILTER (WHERE delay_days > 30) / COUNT(*) AS late_share
FROM d GROUP BY award_month
"""


def rating_distribution(bonuses: DataFrame) -> DataFrame:
    """Rows per (award year, rating points) and their share of the year's rows."""
    counts = (bonuses.select(F.year("bonus_date").alias("bonus_year"),
                             rating_points("performance_rating").alias("points"))
              .groupBy("bonus_year", "points").agg(F.count(F.lit(1)).alias("row_count")))
    year = Window.partitionBy("bonus_year")
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(year))


def bonus_by_year(bonuses: DataFrame, employees: DataFrame) -> DataFrame:
    """Awards, distinct recipients and total bonus per department and award year.

    Awards are summed per (employee, year) first; each such row is one
    recipient, so no distinct count is needed after the join.
    """
    per_employee = (bonuses.where(F.col("employee_id").isNotNull())
                    .groupBy("employee_id", F.year("bonus_date").alias("bonus_year"))
                    .agg(F.count(F.lit(1)).alias("_awards"), F.sum("bonus_amount").alias("_total")))
    return (per_employee.join(employees.select("employee_id", "department_id"), "employee_id")
            .groupBy("department_id", "bonus_year")
            .agg(F.sum("_awards").alias("awards"), F.count(F.lit(1)).alias("recipients"),
                 F.sum("_total").alias("total_bonus")))


def bonus_running_total(bonuses: DataFrame) -> DataFrame:
    """Cumulative bonus per employee on every award row, exact repeats sharing one value.

    Rows are ordered by award date (NULL first), then load time; rows equal
    on both share the cumulative value.  Uses the skew-safe keyed scan, so
    an employee with a large share of all awards is spread over many tasks.
    """
    rows = (bonuses.where(F.col("employee_id").isNotNull())
            .select("employee_id", "bonus_date", "ingested_at", "bonus_amount"))
    return keyed_running(rows, "employee_id", ["bonus_date", "ingested_at"],
                         {"cumulative_bonus": ("sum", "bonus_amount")}, frame="peers")


def rating_trend(bonuses: DataFrame) -> DataFrame:
    """Mean rating points per employee and year, with the change from the previous award year."""
    yearly = (bonuses.where(F.col("employee_id").isNotNull() & F.col("bonus_date").isNotNull())
              .groupBy("employee_id", F.year("bonus_date").alias("bonus_year"))
              .agg(F.avg(rating_points("performance_rating")).alias("mean_points")))
    w = Window.partitionBy("employee_id").orderBy("bonus_year")
    return (yearly.withColumn("prev_year", F.lag("bonus_year").over(w))
            .withColumn("change", F.col("mean_points") - F.lag("mean_points").over(w)))


def bonus_to_salary(bonuses: DataFrame, employees: DataFrame) -> DataFrame:
    """Yearly bonus total over base salary for employees paid a positive salary."""
    yearly = (bonuses.where(F.col("employee_id").isNotNull() & F.col("bonus_date").isNotNull())
              .groupBy("employee_id", F.year("bonus_date").alias("bonus_year"))
              .agg(F.sum("bonus_amount").alias("bonus_total")))
    paid = employees.where(F.col("salary") > 0).select("employee_id", "salary")
    return (yearly.join(paid, "employee_id")
            .select("employee_id", "bonus_year", "bonus_total", "salary",
                    (F.col("bonus_total") / F.col("salary")).alias("ratio")))


def utc_date(ts: str = "ingested_at"):
    """Calendar date (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def late_bonus_rows(bonuses: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per award month: rows, rows loaded more than ``late_after_days`` late, worst delay, late share."""
    d = (bonuses.where(F.col("bonus_date").isNotNull())
         .select(F.trunc("bonus_date", "month").alias("award_month"),
                 F.datediff(utc_date("ingested_at"), F.col("bonus_date")).alias("delay_days")))
    return (d.groupBy("award_month")
            .agg(F.count(F.lit(1)).alias("total_rows"),
                 F.count_if(F.col("delay_days") > late_after_days).alias("late_rows"),
                 F.max("delay_days").alias("max_delay_days"))
            .withColumn("late_share", F.col("late_rows") / F.col("total_rows")))


def bonus_audit_sample(bonuses: DataFrame, seed: int = 42, rate: float = 0.01,
                       large_rate: float = 0.1, large_amount: float = 20000.0) -> DataFrame:
    """Random audit sample: each row kept independently, large awards at a higher rate.

    The draw hashes the seed with the row's values and the number of the copy
    among equal rows, so the same seed on the same rows gives the same sample,
    however they are stored or split.
    """
    keep_rate = F.when(F.col("bonus_amount") >= large_amount, F.lit(large_rate)).otherwise(F.lit(rate))
    copies = bonuses.groupBy(*bonuses.columns).agg(F.count("*").alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies")))
    # A null adds nothing to a hash, so its place is hashed as well.
    values = [c for name in bonuses.columns for c in (F.col(name).isNull(), F.col(name))]
    draw = F.pmod(F.xxhash64(F.lit(seed), "_copy", *values), F.lit(1_000_000)) / 1_000_000
    return rows.where(draw < keep_rate).select(*bonuses.columns)


# Check SQL: records that follow one of the same employee and amount within 30 days.
SUSPECTED_DOUBLE_PAYMENTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM bonuses
           WHERE employee_id IS NOT NULL AND bonus_date IS NOT NULL AND bonus_amount > 0),
o AS (SELECT employee_id, bonus_amount, LAG(bonus_date) OVER (PARTITION BY employee_id, bonus_amount
                                                              ORDER BY bonus_date) AS previous_date, bonus_date
      FROM r)
SELECT *, CAST(bonus_date - previous_date AS INTEGER) AS days_between FROM o WHERE bonus_date - previous_date <= 30
"""

# Check SQL: bonus totals per job held on the award date.
BONUS_BY_JOB_HELD_SQL = f"""
WITH a AS (SELECT DISTINCT assignment_id, employee_id, job_id, {iso_date_sql('start_date')} AS s,
                  {iso_date_sql('end_date')} AS e, end_date FROM job_history),
b AS (SELECT ROW_NUMBER() OVER () AS n, employee_id, bonus_amount, bonus_date, {rating_points_sql()} AS points
      FROM bonuses WHERE employee_id IS NOT NULL AND bonus_date IS NOT NULL),
h AS (SELECT b.*, a.job_id, ROW_NUMBER() OVER (PARTITION BY n ORDER BY s DESC NULLS LAST, assignment_id DESC) AS k
      FROM b LEFT JOIN a ON a.employee_id = b.employee_id AND s <= bonus_date AND (e IS NULL OR e >= bonus_date))
SELECT job_id, CAST(COUNT(*) AS BIGINT) AS awards, CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS recipients,
       SUM(bonus_amount) AS total_bonus, CAST(AVG(points) AS DOUBLE) AS mean_points
FROM h WHERE k = 1 GROUP BY job_id
"""


def suspected_double_payments(bonuses: DataFrame, max_days: int = 30) -> DataFrame:
    """Awards that follow another of the same employee and amount within ``max_days`` days.

    Exact repeats of a row are one record.  Each record but the first is
    compared with the one just before it.
    """
    days = (bonuses.where(F.col("employee_id").isNotNull() & F.col("bonus_date").isNotNull()
                          & (F.col("bonus_amount") > 0))
            .distinct().groupBy("employee_id", "bonus_amount", "bonus_date").agg(F.count(F.lit(1)).alias("_records")))
    earlier = F.lag("bonus_date").over(Window.partitionBy("employee_id", "bonus_amount").orderBy("bonus_date"))
    # Further records of a day follow one of the same day.
    previous = F.concat(F.array("_earlier"), F.array_repeat("bonus_date", (F.col("_records") - 1).cast("int")))
    return (days.withColumn("_earlier", earlier)
            .select("employee_id", "bonus_amount", F.explode(previous).alias("previous_date"), "bonus_date")
            .withColumn("days_between", F.datediff("bonus_date", "previous_date"))
            .where(F.col("days_between") <= max_days))


def bonus_by_job_held(bonuses: DataFrame, history: DataFrame) -> DataFrame:
    """Bonus totals and mean rating points per job, by the job held on the award date.

    If several assignments cover the day, the one started last counts, then
    the greater assignment id.  Awards without a job form the null group.
    """
    awards = (bonuses.where(F.col("employee_id").isNotNull() & F.col("bonus_date").isNotNull())
              .groupBy("employee_id", "bonus_date")
              .agg(F.count(F.lit(1)).alias("awards"), F.sum("bonus_amount").alias("amount"),
                   F.sum(rating_points("performance_rating")).alias("points")))
    held = (awards.select("employee_id", "bonus_date").join(assignment_periods(history), "employee_id")
            .where((F.col("start_day") <= F.col("bonus_date"))
                   & (F.col("end_day").isNull() | (F.col("end_day") >= F.col("bonus_date"))))
            .groupBy("employee_id", "bonus_date")
            .agg(F.max(F.struct("start_day", "assignment_id", "job_id"))["job_id"].alias("job_id")))
    return (awards.join(held, ["employee_id", "bonus_date"], "left")
            .groupBy("job_id", "employee_id")
            .agg(F.sum("awards").alias("awards"), F.sum("amount").alias("amount"), F.sum("points").alias("points"))
            .groupBy("job_id")
            .agg(F.sum("awards").alias("awards"), F.count(F.lit(1)).alias("recipients"),
                 F.sum("amount").alias("total_bonus"), (F.sum("points") / F.sum("awards")).alias("mean_points")))
