"""Assignment-history analyses: job switches, overlapping assignments and periods.

All of them start from :func:`distinct_assignments`, which collapses exact
copies (copies share their ``assignment_id``) with a map-side-combined
aggregate, so even an assignment copied into a large share of all rows
never reaches one task whole.  The per-employee windows and groupings that
follow share one partitioning by ``employee_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import as_of_column, iso_date
from talentflow.functions.sqltext import iso_date_sql, months_between_sql
from talentflow.operators.scans import keyed_running

# Check SQL: distinct assignments with parsed periods.
ASSIGNMENTS_SQL = f"""
SELECT employee_id, first_name, last_name, assignment_id, job_id,
       {iso_date_sql('start_date')} AS start_day, {iso_date_sql('end_date')} AS end_day
FROM (SELECT DISTINCT * FROM job_history)
"""
# Per-employee row order in the check SQL.
EMPLOYEE_ORDER_SQL = "PARTITION BY employee_id ORDER BY start_day ASC NULLS FIRST, assignment_id"

# Check SQL: job switches per employee with the ordered switch list.
JOB_SWITCHES_SQL = f"""
WITH a AS ({ASSIGNMENTS_SQL}),
o AS (SELECT *, LAG(job_id) OVER w AS prev_job_id, ROW_NUMBER() OVER w AS pos
      FROM a WINDOW w AS ({EMPLOYEE_ORDER_SQL})),
f AS (SELECT *, COALESCE(prev_job_id IS NOT NULL AND job_id IS NOT NULL
                         AND job_id <> prev_job_id, FALSE) AS is_switch FROM o)
SELECT employee_id,
       CAST(SUM(CASE WHEN is_switch THEN 1 ELSE 0 END) AS BIGINT) AS job_switches,
       COALESCE(LIST({{'old_job_id': prev_job_id, 'new_job_id': job_id,
                      'switch_date': start_day}} ORDER BY pos) FILTER (WHERE is_switch), [])
         AS switch_history
FROM f GROUP BY employee_id
"""

# Check SQL: assignments overlapping the previous one, with days and partner job.
OVERLAP_ROWS_SQL = f"""
WITH a AS (SELECT * REPLACE (COALESCE(end_day, current_date) AS end_day)
           FROM ({ASSIGNMENTS_SQL})),
o AS (SELECT *, LAG(end_day) OVER w AS prev_end, ROW_NUMBER() OVER w AS pos
      FROM a WINDOW w AS ({EMPLOYEE_ORDER_SQL})),
f AS (SELECT *, CAST(datediff('day', start_day, LEAST(end_day, prev_end)) AS INTEGER) AS days
      FROM o WHERE prev_end IS NOT NULL AND start_day IS NOT NULL AND start_day < prev_end)
SELECT *, LAG(job_id) OVER ({EMPLOYEE_ORDER_SQL}) AS overlapping_job_id FROM f
"""

# Check SQL: overlapping assignments per employee and name (as_of = run date).
OVERLAPPING_JOBS_SQL = f"""
WITH g AS ({OVERLAP_ROWS_SQL})
SELECT employee_id, first_name, last_name, CAST(COUNT(*) AS BIGINT) AS total_overlaps,
       CAST(SUM(days) AS BIGINT) AS total_overlap_days,
       LIST({{'current_job_id': job_id, 'overlapping_job_id': overlapping_job_id,
              'start_date': start_day, 'end_date': end_day,
              'overlap_duration_days': days}} ORDER BY pos) AS overlap_details
FROM g GROUP BY employee_id, first_name, last_name
ORDER BY total_overlaps DESC, employee_id, first_name, last_name
"""



HISTORY_COLUMNS = ("first_name", "last_name", "job_id", "start_date", "end_date")


def distinct_assignments(history: DataFrame, columns=HISTORY_COLUMNS) -> DataFrame:
    """One row per assignment with dates parsed, keeping ``columns`` besides the keys.

    Copies repeat the whole row and ``assignment_id`` identifies a row, so
    a keys-only hash aggregate over (employee, assignment, ``columns``)
    collapses them map-side while the scan still reads only those columns.
    Adds ``start_day`` and ``end_day`` (when the text columns are kept):
    the period's dates read as ``yyyy-MM-dd``, NULL when absent or unusable.
    """
    rows = history.select("employee_id", "assignment_id", *columns).distinct()
    if "start_date" in columns:
        rows = rows.withColumn("start_day", iso_date("start_date"))
    if "end_date" in columns:
        rows = rows.withColumn("end_day", iso_date("end_date"))
    return rows


def employee_order() -> Window:
    """Per-employee row order: start date (NULL first), then assignment number."""
    return (Window.partitionBy("employee_id")
            .orderBy(F.col("start_day").asc_nulls_first(), F.col("assignment_id").asc()))


def _sorted_structs(position: str, fields: dict) -> F.Column:
    """collect_list of structs, re-ordered by ``position`` and stripped of it.

    collect_list order depends on how rows reach the aggregate; sorting by an
    explicit position makes the list deterministic.
    """
    items = F.collect_list(F.struct(F.col(position).alias("_pos"),
                                    *[c.alias(n) for n, c in fields.items()]))
    return F.transform(F.array_sort(items),
                       lambda x: F.struct(*[x[n].alias(n) for n in fields]))


def previous_row_value(rows: DataFrame, value: str, out: str) -> DataFrame:
    """Skew-safe ``lag(value)`` in employee order, without a per-employee window.

    The previous row is the greatest (start day, assignment) among earlier
    rows, so the lag is a running maximum of that struct — which the keyed
    scan spreads over many tasks even for an employee with a large share of
    all rows.  Also adds ``position``, the 1-based row number.
    """
    me = F.struct(F.col("start_day").alias("s"), F.col("assignment_id").alias("a"),
                  F.col(value).alias("v"))
    scanned = keyed_running(rows.withColumn("_prev_me", me).withColumn("_one", F.lit(1)),
                            "employee_id", ["start_day", "assignment_id"],
                            {"_prev": ("max", "_prev_me"), "_before": ("count", "_one")},
                            frame="before")
    return (scanned.withColumn(out, F.col("_prev.v"))
            .withColumn("position", F.col("_before") + 1)
            .drop("_prev_me", "_one", "_prev", "_before"))


def switch_rows(history: DataFrame, skew_safe: bool = False) -> DataFrame:
    """Every assignment with its predecessor's job and a switch flag.

    A switch is a row whose job and the previous row's job are both known
    and differ; a NULL job breaks the chain.  With ``skew_safe`` the
    predecessor comes from :func:`previous_row_value` instead of a
    per-employee window, for histories where one employee may hold a large
    share of all rows.
    """
    w = employee_order()
    rows = distinct_assignments(history, ("job_id", "start_date"))
    if skew_safe:
        rows = previous_row_value(rows.select("employee_id", "assignment_id", "job_id", "start_day"),
                                  "job_id", "prev_job_id")
    else:
        rows = rows.select("employee_id", "assignment_id", "job_id", "start_day",
                           F.lag("job_id").over(w).alias("prev_job_id"),
                           F.row_number().over(w).alias("position"))
    return (rows.select("employee_id", "assignment_id", "job_id", "start_day", "prev_job_id",
                        "position")
            .withColumn("is_switch",
                        F.col("prev_job_id").isNotNull() & F.col("job_id").isNotNull()
                        & (F.col("job_id") != F.col("prev_job_id"))))


def job_switches(history: DataFrame, skew_safe: bool = False) -> DataFrame:
    """Number and ordered list of job changes per employee in the history.

    ``switch_history`` holds (old job, new job, date of the later row) in
    history order and is an empty list, never NULL, for an employee
    without switches.  ``skew_safe`` as in :func:`switch_rows`.
    """
    rows = switch_rows(history, skew_safe)
    record = F.when(F.col("is_switch"), F.struct(
        F.col("position").alias("_pos"), F.col("prev_job_id").alias("old_job_id"),
        F.col("job_id").alias("new_job_id"), F.col("start_day").alias("switch_date")))
    return (rows.groupBy("employee_id")
            .agg(F.sum(F.col("is_switch").cast("long")).alias("job_switches"),
                 F.collect_list(record).alias("_records"))
            .select("employee_id", "job_switches",
                    F.transform(F.array_sort("_records"),
                                lambda x: F.struct(x["old_job_id"].alias("old_job_id"),
                                                   x["new_job_id"].alias("new_job_id"),
                                                   x["switch_date"].alias("switch_date")))
                    .alias("switch_history")))


def overlap_rows(history: DataFrame, as_of=None, inclusive_days: bool = False,
                 partner: str = "previous_overlap", skew_safe: bool = False) -> DataFrame:
    """Assignments that start strictly before the previous assignment ends.

    Open ends are closed at ``as_of``.  ``overlap_duration_days`` runs from
    the start to the earlier of the two ends, end day excluded (add one
    day each with ``inclusive_days``).  ``overlapping_job_id`` is the job of
    the employee's previous overlapping row (``partner="previous_overlap"``)
    or of the assignment just before (``partner="previous_assignment"``).
    """
    if partner not in ("previous_overlap", "previous_assignment"):
        raise ValueError(f"unknown partner rule {partner!r}")
    w = employee_order()
    rows = (distinct_assignments(history)
            .withColumn("end_day", F.coalesce(F.col("end_day"), as_of_column(as_of))))
    if skew_safe:
        rows = previous_row_value(
            rows.withColumn("_end_job", F.struct(F.col("end_day").alias("e"), F.col("job_id").alias("j"))),
            "_end_job", "_prev_end_job")
        rows = (rows.withColumn("prev_end", F.col("_prev_end_job.e"))
                .withColumn("prev_job", F.col("_prev_end_job.j")).drop("_end_job", "_prev_end_job"))
    else:
        rows = (rows.withColumn("prev_end", F.lag("end_day").over(w))
                .withColumn("prev_job", F.lag("job_id").over(w))
                .withColumn("position", F.row_number().over(w)))
    days = F.datediff(F.least("end_day", "prev_end"), F.col("start_day"))
    if inclusive_days:
        days = days + 1
    overlaps = (rows.where(F.col("prev_end").isNotNull() & F.col("start_day").isNotNull()
                           & (F.col("start_day") < F.col("prev_end")))
                .withColumn("overlap_duration_days", days))
    if partner == "previous_assignment":
        return overlaps.withColumn("overlapping_job_id", F.col("prev_job"))
    if skew_safe:
        # Positions among the overlapping rows keep the employee order of the lists.
        return previous_row_value(overlaps.drop("position"), "job_id", "overlapping_job_id")
    return overlaps.withColumn("overlapping_job_id", F.lag("job_id").over(employee_order()))


def overlapping_jobs(history: DataFrame, as_of=None, inclusive_days: bool = False,
                     partner: str = "previous_overlap", skew_safe: bool = False) -> DataFrame:
    """Employees with overlapping assignments: count, total days and details.

    One row per (employee, first name, last name) of the overlapping rows,
    sorted by overlap count descending, then employee.
    """
    return (overlap_groups(history, as_of, inclusive_days, partner, skew_safe)
            .orderBy(F.col("total_overlaps").desc(), "employee_id", "first_name", "last_name"))


def overlap_groups(history: DataFrame, as_of=None, inclusive_days: bool = False,
                   partner: str = "previous_overlap", skew_safe: bool = False) -> DataFrame:
    """:func:`overlapping_jobs` without the final sort, for use inside other plans."""
    rows = overlap_rows(history, as_of, inclusive_days, partner, skew_safe)
    details = _sorted_structs("position", {
        "current_job_id": F.col("job_id"),
        "overlapping_job_id": F.col("overlapping_job_id"),
        "start_date": F.col("start_day"),
        "end_date": F.col("end_day"),
        "overlap_duration_days": F.col("overlap_duration_days"),
    })
    return (rows.groupBy("employee_id", "first_name", "last_name")
            .agg(F.count(F.lit(1)).alias("total_overlaps"),
                 F.sum("overlap_duration_days").alias("total_overlap_days"),
                 details.alias("overlap_details")))


def assignment_periods(history: DataFrame) -> DataFrame:
    """One row per assignment with job and parsed dates, copies collapsed."""
    return distinct_assignments(history, ("job_id", "start_date", "end_date"))


def leave_dates(history: DataFrame) -> DataFrame:
    """(employee_id, left_on): the end of the last assignment; null while any is open."""
    return (assignment_periods(history).groupBy("employee_id")
            .agg(F.when(F.count_if(F.col("end_day").isNull()) == 0, F.max("end_day")).alias("left_on")))


# Check SQL: start, end, open flag and length of every assignment (as_of = run date).
ASSIGNMENT_DURATIONS_SQL = f"""
SELECT assignment_id, employee_id, job_id, start_day, end_day, end_day IS NULL AS is_open,
       CAST(datediff('day', start_day, COALESCE(end_day, current_date)) AS INTEGER) AS duration_days
FROM ({ASSIGNMENTS_SQL})
"""

# Check SQL: job-to-job moves with the number of distinct employees making each.
TRANSITION_MATRIX_SQL = f"""
WITH a AS ({ASSIGNMENTS_SQL}),
o AS (SELECT *, LAG(job_id) OVER (PARTITION BY employee_id ORDER BY start_day ASC NULLS FIRST,
                                                             assignment_id) AS prev_job_id FROM a)
SELECT prev_job_id AS old_job_id, job_id AS new_job_id, CAST(COUNT(*) AS BIGINT) AS transitions,
       CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS employees
FROM o WHERE prev_job_id IS NOT NULL AND job_id IS NOT NULL AND job_id <> prev_job_id
GROUP BY prev_job_id, job_id
"""

# Check SQL: assignments starting before any earlier assignment has ended (as_of = run date).
OVERLAPS_ANY_EARLIER_SQL = f"""
WITH a AS (SELECT employee_id, assignment_id, start_day AS start_date,
                  COALESCE(end_day, current_date) AS end_date
           FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL),
o AS (SELECT *, MAX(end_date) OVER (PARTITION BY employee_id ORDER BY start_date, assignment_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covering_end
      FROM a)
SELECT employee_id, assignment_id, start_date, end_date, covering_end,
       CAST(datediff('day', start_date, LEAST(end_date, covering_end)) AS INTEGER) AS overlap_days
FROM o WHERE covering_end IS NOT NULL AND start_date < covering_end
"""

# Check SQL: active assignments and employees on every month end (as_of = run date).
HEADCOUNT_BY_MONTH_SQL = f"""
WITH m AS (
  SELECT CAST(last_day(d) AS DATE) AS month_end
  FROM generate_series(DATE '2016-01-01', current_date, INTERVAL 1 MONTH) t(d)
  WHERE last_day(d) <= current_date),
a AS (SELECT * FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL)
SELECT m.month_end, CAST(COUNT(DISTINCT a.assignment_id) AS BIGINT) AS active_assignments,
       CAST(COUNT(DISTINCT a.employee_id) AS BIGINT) AS active_employees
FROM m LEFT JOIN a ON a.start_day <= m.month_end AND (a.end_day IS NULL OR a.end_day >= m.month_end)
GROUP BY m.month_end
"""

# Check SQL: periods between assignments when an employee held no job.
ASSIGNMENT_GAPS_SQL = f"""
WITH a AS (SELECT * FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL),
o AS (SELECT *,
        MAX(end_day) OVER w AS prev_max_end,
        SUM(CASE WHEN end_day IS NULL THEN 1 ELSE 0 END) OVER w AS prev_open,
        COUNT(*) OVER w AS prev_rows
      FROM a WINDOW w AS (PARTITION BY employee_id ORDER BY start_day, assignment_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT employee_id, CAST(prev_max_end + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(start_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(datediff('day', prev_max_end, start_day) - 1 AS INTEGER) AS gap_days
FROM o WHERE prev_rows > 0 AND prev_open = 0 AND datediff('day', prev_max_end, start_day) > 1
"""

# Check SQL: employees who left, by month of their last assignment end (as_of = run date).
LEAVERS_BY_MONTH_SQL = f"""
WITH e AS (SELECT employee_id, COUNT(*) AS n, COUNT(end_day) AS ended, MAX(end_day) AS leave_date
           FROM ({ASSIGNMENTS_SQL}) GROUP BY employee_id)
SELECT date_trunc('month', leave_date)::DATE AS leave_month, CAST(COUNT(*) AS BIGINT) AS leavers
FROM e WHERE n = ended AND leave_date <= current_date
GROUP BY date_trunc('month', leave_date)
"""

# Check SQL: the assignment each employee holds on the run date.
CURRENT_ASSIGNMENT_SQL = f"""
WITH a AS (SELECT * FROM ({ASSIGNMENTS_SQL})
           WHERE start_day IS NOT NULL AND start_day <= current_date
             AND (end_day IS NULL OR end_day >= current_date)),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY employee_id
                                   ORDER BY start_day DESC, assignment_id DESC) AS rn FROM a)
SELECT employee_id, assignment_id, job_id, start_day AS start_date, end_day AS end_date
FROM r WHERE rn = 1
"""

# Check SQL: consecutive same-job assignments merged into continuous spells.
JOB_SPELLS_SQL = f"""
WITH a AS (SELECT * FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL AND job_id IS NOT NULL),
r AS (SELECT *, CASE WHEN job_id IS DISTINCT FROM LAG(job_id) OVER w THEN 1 ELSE 0 END AS new_run
      FROM a WINDOW w AS (PARTITION BY employee_id ORDER BY start_day, assignment_id)),
k AS (SELECT *, SUM(new_run) OVER (PARTITION BY employee_id ORDER BY start_day, assignment_id
                                   ROWS UNBOUNDED PRECEDING) AS run_id FROM r),
p AS (SELECT *,
        MAX(end_day) OVER w2 AS prev_max_end,
        SUM(CASE WHEN end_day IS NULL THEN 1 ELSE 0 END) OVER w2 AS prev_open,
        COUNT(*) OVER w2 AS prev_rows
      FROM k WINDOW w2 AS (PARTITION BY employee_id, run_id ORDER BY start_day, assignment_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
s AS (SELECT *, CASE WHEN prev_rows = 0 THEN 1
                     WHEN prev_open > 0 THEN 0
                     WHEN start_day <= prev_max_end + INTERVAL 1 DAY THEN 0 ELSE 1 END AS new_spell
      FROM p),
t AS (SELECT *, SUM(new_spell) OVER (PARTITION BY employee_id ORDER BY start_day, assignment_id
                                     ROWS UNBOUNDED PRECEDING) AS spell_id FROM s)
SELECT employee_id, ANY_VALUE(job_id) AS job_id, MIN(start_day) AS spell_start,
       CASE WHEN COUNT(end_day) < COUNT(*) THEN NULL ELSE MAX(end_day) END AS spell_end,
       CAST(COUNT(*) AS BIGINT) AS assignments
FROM t GROUP BY employee_id, spell_id
"""


def assignment_durations(history: DataFrame, as_of=None) -> DataFrame:
    """Start, end, open flag and length in days of every assignment (open ones up to ``as_of``)."""
    a = assignment_periods(history)
    return a.select("assignment_id", "employee_id", "job_id", "start_day", "end_day",
                    F.col("end_day").isNull().alias("is_open"),
                    F.datediff(F.coalesce(F.col("end_day"), as_of_column(as_of)), F.col("start_day"))
                    .alias("duration_days"))


def transition_matrix(history: DataFrame) -> DataFrame:
    """Number of moves and of distinct employees for each (old job, new job) pair."""
    per_employee = (switch_rows(history).where(F.col("is_switch"))
                    .groupBy(F.col("prev_job_id").alias("old_job_id"),
                             F.col("job_id").alias("new_job_id"), "employee_id")
                    .agg(F.count(F.lit(1)).alias("_n")))
    return (per_employee.groupBy("old_job_id", "new_job_id")
            .agg(F.sum("_n").alias("transitions"), F.count(F.lit(1)).alias("employees")))


def _dated_order() -> Window:
    return Window.partitionBy("employee_id").orderBy("start_day", "assignment_id")


def overlaps_any_earlier(history: DataFrame, as_of=None) -> DataFrame:
    """Assignments starting before the latest end among all earlier assignments of the employee."""
    a = (distinct_assignments(history, ("start_date", "end_date")).where(F.col("start_day").isNotNull())
         .select("employee_id", "assignment_id", F.col("start_day").alias("start_date"),
                 F.coalesce(F.col("end_day"), as_of_column(as_of)).alias("end_date")))
    return (keyed_running(a, "employee_id", ["start_date", "assignment_id"],
                          {"covering_end": ("max", "end_date")}, frame="before")
            .where(F.col("covering_end").isNotNull() & (F.col("start_date") < F.col("covering_end")))
            .select("employee_id", "assignment_id", "start_date", "end_date", "covering_end",
                    F.datediff(F.least("end_date", "covering_end"), F.col("start_date"))
                    .alias("overlap_days")))


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def _month_end_of_index(i):
    return F.last_day(F.make_date((i / 12).cast("int"), (i % 12 + 1).cast("int"), F.lit(1)))


def headcount_by_month(history: DataFrame, as_of=None, first_month: str = "2016-01-01") -> DataFrame:
    """Active assignments and distinct active employees on every month end up to ``as_of``.

    Each assignment becomes the range of month-end indices it covers; an
    employee's ranges are merged into islands so an employee with several
    concurrent assignments counts once.  Ranges turn into +1/-1 deltas
    whose running sum over the month axis is the headcount, so the work is
    linear in the history whatever the length of the assignments.
    """
    as_of_c = as_of_column(as_of)
    first_idx = _month_index(F.to_date(F.lit(first_month)))
    last_idx = F.when(as_of_c == F.last_day(as_of_c), _month_index(as_of_c)) \
        .otherwise(_month_index(as_of_c) - 1)
    end_idx = F.when(F.col("end_day").isNull(), last_idx) \
        .when(F.col("end_day") == F.last_day("end_day"), _month_index(F.col("end_day"))) \
        .otherwise(_month_index(F.col("end_day")) - 1)
    ranges = (distinct_assignments(history, ("start_date", "end_date")).where(F.col("start_day").isNotNull())
              .select("employee_id", "assignment_id",
                      F.greatest(_month_index(F.col("start_day")), first_idx).alias("lo"),
                      F.least(end_idx, last_idx).alias("hi"))
              .where(F.col("lo") <= F.col("hi")))
    prev_hi = F.max("hi").over(Window.partitionBy("employee_id").orderBy("lo", "assignment_id")
                               .rowsBetween(Window.unboundedPreceding, -1))
    islands = (ranges.withColumn("_new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0))
               .withColumn("_island", F.sum("_new").over(
                   Window.partitionBy("employee_id").orderBy("lo", "assignment_id")
                   .rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy("employee_id", "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))

    def deltas(df, name):
        return (df.select(F.explode(F.array(F.struct(F.col("lo").alias("m"), F.lit(1).alias("d")),
                                            F.struct((F.col("hi") + 1).alias("m"),
                                                     F.lit(-1).alias("d")))).alias("x"))
                .groupBy(F.col("x.m").alias("m")).agg(F.sum("x.d").alias(name)))

    spark = history.sparkSession
    axis = (spark.range(1).select(F.explode(F.sequence(first_idx, F.greatest(first_idx, last_idx))).alias("m"))
            .where(F.col("m") <= last_idx))
    running = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    return (axis.join(deltas(ranges, "_da"), "m", "left").join(deltas(islands, "_de"), "m", "left")
            .select(_month_end_of_index(F.col("m")).alias("month_end"),
                    F.sum(F.coalesce("_da", F.lit(0))).over(running).cast("long")
                    .alias("active_assignments"),
                    F.sum(F.coalesce("_de", F.lit(0))).over(running).cast("long")
                    .alias("active_employees")))


def assignment_gaps(history: DataFrame) -> DataFrame:
    """Periods between assignments during which the employee held no job."""
    a = (distinct_assignments(history, ("start_date", "end_date"))
         .where(F.col("start_day").isNotNull())
         .select("employee_id", "assignment_id", "start_day", "end_day",
                 F.col("end_day").isNull().cast("int").alias("_is_open"), F.lit(1).alias("_one")))
    return (keyed_running(a, "employee_id", ["start_day", "assignment_id"],
                          {"_prev_end": ("max", "end_day"), "_open": ("sum", "_is_open"),
                           "_rows": ("count", "_one")}, frame="before")
            .where((F.col("_rows") > 0) & (F.col("_open") == 0)
                   & (F.datediff(F.col("start_day"), F.col("_prev_end")) > 1))
            .select("employee_id", F.date_add("_prev_end", 1).alias("gap_start"),
                    F.date_sub("start_day", 1).alias("gap_end"),
                    (F.datediff(F.col("start_day"), F.col("_prev_end")) - 1).alias("gap_days")))


def job_spells(history: DataFrame, skew_safe: bool = False) -> DataFrame:
    """Consecutive assignments in the same job merged into continuous spells.

    Within a run of same-job rows a new spell starts when no earlier row of
    the run is open and the row starts more than one day after the run's
    latest end so far; spells are gaps-and-islands over that flag.  With
    ``skew_safe`` every step is a keyed scan instead of a per-employee
    window.
    """
    order = _dated_order()
    a = (distinct_assignments(history, ("job_id", "start_date", "end_date"))
         .where(F.col("start_day").isNotNull() & F.col("job_id").isNotNull())
         .select("employee_id", "assignment_id", "job_id", "start_day", "end_day"))
    if skew_safe:
        return _job_spells_scanned(a)
    runs = (a.withColumn("_new_run", (~F.col("job_id").eqNullSafe(F.lag("job_id").over(order)))
                         .cast("int"))
            .withColumn("_run", F.sum("_new_run").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    in_run = (Window.partitionBy("employee_id", "_run").orderBy("start_day", "assignment_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    flagged = (runs.withColumn("_prev_end", F.max("end_day").over(in_run))
               .withColumn("_open", F.sum(F.col("end_day").isNull().cast("int")).over(in_run))
               .withColumn("_rows", F.count(F.lit(1)).over(in_run))
               .withColumn("_new_spell",
                           F.when(F.col("_rows") == 0, 1).when(F.col("_open") > 0, 0)
                           .when(F.col("start_day") <= F.date_add("_prev_end", 1), 0).otherwise(1))
               .withColumn("_spell", F.sum("_new_spell").over(order.rowsBetween(Window.unboundedPreceding, 0))))
    return (flagged.groupBy("employee_id", "_spell")
            .agg(F.first("job_id").alias("job_id"), F.min("start_day").alias("spell_start"),
                 F.when(F.count("end_day") < F.count(F.lit(1)), F.lit(None).cast("date"))
                 .otherwise(F.max("end_day")).alias("spell_end"),
                 F.count(F.lit(1)).alias("assignments"))
            .drop("_spell"))


def _job_spells_scanned(a: DataFrame) -> DataFrame:
    order_cols = ["start_day", "assignment_id"]
    runs = previous_row_value(a, "job_id", "_prev_job").drop("position")
    runs = runs.withColumn("_new_run", (~F.col("job_id").eqNullSafe(F.col("_prev_job"))).cast("int"))
    runs = keyed_running(runs, "employee_id", order_cols, {"_run": ("sum", "_new_run")}, "peers")
    in_run = runs.withColumn("_er", F.struct("employee_id", "_run")).withColumn(
        "_is_open", F.col("end_day").isNull().cast("int")).withColumn("_one", F.lit(1))
    flagged = keyed_running(in_run, "_er", order_cols,
                            {"_prev_end": ("max", "end_day"), "_open": ("sum", "_is_open"),
                             "_rows": ("count", "_one")}, "before")
    flagged = flagged.withColumn(
        "_new_spell", F.when(F.col("_rows") == 0, 1).when(F.col("_open") > 0, 0)
        .when(F.col("start_day") <= F.date_add("_prev_end", 1), 0).otherwise(1))
    spells = keyed_running(flagged, "employee_id", order_cols, {"_spell": ("sum", "_new_spell")},
                           "peers")
    return (spells.groupBy("employee_id", "_spell")
            .agg(F.first("job_id").alias("job_id"), F.min("start_day").alias("spell_start"),
                 F.when(F.count("end_day") < F.count(F.lit(1)), F.lit(None).cast("date"))
                 .otherwise(F.max("end_day")).alias("spell_end"),
                 F.count(F.lit(1)).alias("assignments"))
            .drop("_spell"))


def leavers_by_month(history: DataFrame, as_of=None) -> DataFrame:
    """Employees whose every assignment has ended by ``as_of``, by month of their last end."""
    per_employee = (assignment_periods(history).groupBy("employee_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.count("end_day").alias("_ended"),
                         F.max("end_day").alias("_leave")))
    return (per_employee.where((F.col("_n") == F.col("_ended"))
                               & (F.col("_leave") <= as_of_column(as_of)))
            .groupBy(F.trunc("_leave", "month").alias("leave_month"))
            .agg(F.count(F.lit(1)).alias("leavers")))


def current_assignment(history: DataFrame, as_of=None) -> DataFrame:
    """The assignment covering ``as_of`` for each employee: latest start, then highest number."""
    as_of_c = as_of_column(as_of)
    covering = (assignment_periods(history)
                .where(F.col("start_day").isNotNull() & (F.col("start_day") <= as_of_c)
                       & (F.col("end_day").isNull() | (F.col("end_day") >= as_of_c))))
    pick = F.max(F.struct("start_day", "assignment_id", "job_id", "end_day"))
    return (covering.groupBy("employee_id").agg(pick.alias("_a"))
            .select("employee_id", F.col("_a.assignment_id").alias("assignment_id"),
                    F.col("_a.job_id").alias("job_id"), F.col("_a.start_day").alias("start_date"),
                    F.col("_a.end_day").alias("end_date")))


def job_switch_count(history: DataFrame) -> DataFrame:
    """(employee_id, job_switches) for every employee in the history."""
    return job_switches(history).select("employee_id", "job_switches")


def job_switch_history(history: DataFrame) -> DataFrame:
    """(employee_id, switch_history) for every employee in the history."""
    return job_switches(history).select("employee_id", "switch_history")


def closed_assignments(history: DataFrame, as_of=None) -> DataFrame:
    """Distinct assignments with open (or unusable) ends closed at ``as_of``."""
    return (assignment_periods(history)
            .select("assignment_id", "employee_id", "job_id", F.col("start_day").alias("start_date"),
                    F.coalesce(F.col("end_day"), as_of_column(as_of)).alias("end_date")))


def previous_end_dates(history: DataFrame, as_of=None) -> DataFrame:
    """Every assignment with the closed end of the employee's previous assignment."""
    w = employee_order()
    return (distinct_assignments(history, ("start_date", "end_date"))
            .withColumn("end_day", F.coalesce(F.col("end_day"), as_of_column(as_of)))
            .select("employee_id", "assignment_id", F.col("start_day").alias("start_date"),
                    F.col("end_day").alias("end_date"),
                    F.lag("end_day").over(w).alias("prev_end_date")))


def overlap_totals(history: DataFrame, as_of=None) -> DataFrame:
    """Overlap count and summed days per (employee, first name, last name)."""
    return overlap_groups(history, as_of=as_of).select(
        "employee_id", "first_name", "last_name", "total_overlaps", "total_overlap_days")


def overlap_details(history: DataFrame, as_of=None) -> DataFrame:
    """The ordered list of overlap records per (employee, first name, last name)."""
    return overlap_groups(history, as_of=as_of).select(
        "employee_id", "first_name", "last_name", "overlap_details")


# Check SQL: share of each hire-year cohort holding an assignment at each anniversary.
HIRE_COHORT_SURVIVAL_SQL = f"""
WITH e AS (
  SELECT employee_id, {iso_date_sql('hire_date')} AS hired FROM employees
  WHERE {iso_date_sql('hire_date')} IS NOT NULL),
a AS (
  SELECT employee_id, start_day, end_day FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL),
k AS (
  SELECT e.employee_id, year(e.hired) AS hire_year, y.k AS years_since_hire,
         CAST(e.hired + y.k * INTERVAL 1 YEAR AS DATE) AS d
  FROM e JOIN (SELECT range AS k FROM range(1, 200)) y
    ON CAST(e.hired + y.k * INTERVAL 1 YEAR AS DATE) <= current_date)
SELECT CAST(hire_year AS INTEGER) AS hire_year, CAST(years_since_hire AS INTEGER) AS years_since_hire,
       CAST(COUNT(*) AS BIGINT) AS cohort_size,
       CAST(COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM a WHERE a.employee_id = k.employee_id AND a.start_day <= k.d
           AND (a.end_day IS NULL OR a.end_day >= k.d))) AS BIGINT) AS still_active,
       COUNT(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM a WHERE a.employee_id = k.employee_id AND a.start_day <= k.d
           AND (a.end_day IS NULL OR a.end_day >= k.d))) / COUNT(*) AS survival_share
FROM k GROUP BY hire_year, years_since_hire
"""


def hire_cohort_survival(employees: DataFrame, history: DataFrame, as_of=None) -> DataFrame:
    """Share of each hire-year cohort that holds an assignment on each hire anniversary.

    Employees with a valid hire date expand into one row per anniversary
    reached by ``as_of`` (so at most one row per elapsed year); a semi-join
    on the employee with a period condition marks the anniversaries covered
    by an assignment (start on or before, end NULL or on or after).
    """
    as_of_c = as_of_column(as_of)
    hired = iso_date("hire_date")
    years = F.floor(F.months_between(as_of_c, hired) / 12).cast("int")
    marks = (employees.select("employee_id", hired.alias("_hired"), years.alias("_years"))
             .where(F.col("_hired").isNotNull() & (F.col("_years") >= 1))
             .select("employee_id", F.year("_hired").alias("hire_year"), "_hired",
                     F.explode(F.sequence(F.lit(1), F.col("_years"))).alias("years_since_hire"))
             .withColumn("_d", F.add_months("_hired", F.col("years_since_hire") * 12))
             .where(F.col("_d") <= as_of_c))
    periods = (distinct_assignments(history, ("start_date", "end_date"))
               .where(F.col("start_day").isNotNull())
               .select(F.col("employee_id").alias("_e"), "start_day", "end_day"))
    covered = (marks.join(periods, (F.col("employee_id") == F.col("_e"))
                          & (F.col("start_day") <= F.col("_d"))
                          & (F.col("end_day").isNull() | (F.col("end_day") >= F.col("_d"))),
                          "left_semi")
               .select("employee_id", "years_since_hire", F.lit(1).alias("_active")))
    return (marks.join(covered, ["employee_id", "years_since_hire"], "left")
            .groupBy("hire_year", "years_since_hire")
            .agg(F.count(F.lit(1)).alias("cohort_size"), F.count("_active").alias("still_active"))
            .withColumn("survival_share", F.col("still_active") / F.col("cohort_size")))


# Check SQL: moves up a job level with the time spent in the previous role.
LEVEL_PROGRESSION_SQL = f"""
WITH a AS (
  SELECT employee_id, assignment_id, job_id, start_day,
         TRY_CAST(regexp_extract(job_id, '_([0-9]+)$', 1) AS INTEGER) AS lvl,
         regexp_extract(job_id, '^([^_]+)_', 1) AS fam
  FROM ({ASSIGNMENTS_SQL}) WHERE start_day IS NOT NULL AND job_id IS NOT NULL),
o AS (SELECT *, LAG(lvl) OVER w AS prev_lvl, LAG(fam) OVER w AS prev_fam, LAG(start_day) OVER w AS prev_start
      FROM a WINDOW w AS (PARTITION BY employee_id ORDER BY start_day, assignment_id))
SELECT fam AS job_family, prev_lvl AS from_level, lvl AS to_level,
       CAST(COUNT(*) AS BIGINT) AS promotions, CAST(COUNT(DISTINCT employee_id) AS BIGINT) AS employees,
       AVG({months_between_sql('start_day', 'prev_start')}) AS avg_months_in_previous
FROM o WHERE fam = prev_fam AND lvl > prev_lvl
GROUP BY fam, prev_lvl, lvl
"""

# Job ids are FAMILY_ROLE_LEVEL; the level is the trailing number, the family the first part.
_LEVEL_PATTERN = r"_([0-9]+)$"
_FAMILY_PATTERN = r"^([^_]+)_"


def level_progression(history: DataFrame) -> DataFrame:
    """Moves up a job level within a job family, per family and (from, to) level.

    Rows without a start date or job are left out; among the rest, in
    employee order, a row of the same family as the previous one and with
    a higher level is a promotion.  ``avg_months_in_previous`` is the mean time, in months
    (31-day fractions, month ends whole), from the previous assignment's
    start to the promotion.
    """
    rows = (distinct_assignments(history, ("job_id", "start_date"))
            .where(F.col("start_day").isNotNull() & F.col("job_id").isNotNull())
            .select("employee_id", "assignment_id", "start_day",
                    F.regexp_extract("job_id", _LEVEL_PATTERN, 1).alias("_lvl_text"),
                    F.regexp_extract("job_id", _FAMILY_PATTERN, 1).alias("job_family"))
            .withColumn("level", F.when(F.col("_lvl_text") != "", F.col("_lvl_text").cast("int"))))
    w = Window.partitionBy("employee_id").orderBy("start_day", "assignment_id")
    moves = (rows.withColumn("from_level", F.lag("level").over(w))
             .withColumn("_prev_start", F.lag("start_day").over(w))
             .withColumn("_prev_family", F.lag("job_family").over(w))
             .where((F.col("job_family") == F.col("_prev_family"))
                    & (F.col("level") > F.col("from_level"))))
    months = F.months_between("start_day", "_prev_start", True)
    per_employee = (moves.groupBy("job_family", "from_level", F.col("level").alias("to_level"),
                                  "employee_id")
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum(months).alias("_months")))
    return (per_employee.groupBy("job_family", "from_level", "to_level")
            .agg(F.sum("_n").alias("promotions"), F.count(F.lit(1)).alias("employees"),
                 (F.sum("_months") / F.sum("_n")).alias("avg_months_in_previous")))


# Check SQL: employees per department who changed job family within the year up to the run date.
INTERNAL_MOBILITY_BY_DEPARTMENT_SQL = f"""
WITH a AS ({ASSIGNMENTS_SQL}),
o AS (SELECT employee_id, start_day, job_id,
             LAG(job_id) OVER ({EMPLOYEE_ORDER_SQL}) AS prev_job_id FROM a),
m AS (SELECT DISTINCT employee_id FROM o
      WHERE prev_job_id IS NOT NULL AND job_id IS NOT NULL AND job_id <> prev_job_id
        AND regexp_extract(job_id, '^([^_]+)_', 1) <> regexp_extract(prev_job_id, '^([^_]+)_', 1)
        AND start_day > current_date - INTERVAL 365 DAY AND start_day <= current_date)
SELECT e.department_id, CAST(COUNT(*) AS BIGINT) AS employees,
       CAST(COUNT(m.employee_id) AS BIGINT) AS movers,
       COUNT(m.employee_id) / COUNT(*) AS mover_share
FROM employees e LEFT JOIN m ON e.employee_id = m.employee_id
GROUP BY e.department_id
"""


def internal_mobility_by_department(employees: DataFrame, history: DataFrame, as_of=None,
                                    window_days: int = 365) -> DataFrame:
    """Share of each department's employees who moved to another job family in the last year.

    A move is a job switch (as in :func:`job_switches`) whose new job is in
    a different family (the first part of a FAMILY_ROLE_LEVEL job id),
    dated within the ``window_days`` ending on ``as_of``.  Departments come
    from the employee master; NULL departments form one group.
    """
    as_of_c = as_of_column(as_of)
    family_new = F.regexp_extract("job_id", _FAMILY_PATTERN, 1)
    family_old = F.regexp_extract("prev_job_id", _FAMILY_PATTERN, 1)
    movers = (switch_rows(history)
              .where(F.col("is_switch") & (family_new != family_old)
                     & (F.col("start_day") > F.date_sub(as_of_c, window_days))
                     & (F.col("start_day") <= as_of_c))
              .select("employee_id").distinct().withColumn("_mover", F.lit(1)))
    return (employees.select("employee_id", "department_id")
            .join(movers, "employee_id", "left")
            .groupBy("department_id")
            .agg(F.count(F.lit(1)).alias("employees"), F.count("_mover").alias("movers"))
            .withColumn("mover_share", F.col("movers") / F.col("employees")))
