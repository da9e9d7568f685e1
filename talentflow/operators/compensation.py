"""Compensation analyses: total pay, in-department salary rank and pay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.functions.pay import total_comp
from talentflow.functions.sqltext import total_comp_sql
from talentflow.operators.joins import bounded_broadcast
from talentflow.operators.ranking import rank_by_value, top_k_by_value

# Check SQL: department -> location -> country -> region, as one flat table.
DEPARTMENT_GEOGRAPHY_SQL = """
SELECT d.department_id, d.department_name, c.country_id, r.region_name
FROM departments d
LEFT JOIN locations l ON d.location_id = l.location_id
LEFT JOIN countries c ON l.country_id = c.country_id
LEFT JOIN regions r ON c.region_id = r.region_id
"""

# Check SQL: compensation analysis recomputed from the raw tables.
COMPENSATION_ANALYSIS_SQL = f"""
WITH geo AS ({DEPARTMENT_GEOGRAPHY_SQL})
SELECT e.employee_id, e.first_name, e.last_name, e.email, g.department_name, j.job_title,
       g.region_name, {total_comp_sql('e.salary', 'e.commission_pct')} AS total_comp,
       CAST(RANK() OVER (PARTITION BY e.department_id ORDER BY e.salary DESC NULLS LAST)
            AS INTEGER) AS salary_rank
FROM employees e
LEFT JOIN geo g ON e.department_id = g.department_id
LEFT JOIN jobs j ON e.job_id = j.job_id
"""

# Check SQL: top earners by total pay per department, ties at the cut kept (k = 3).
TOP_EARNERS_PER_DEPARTMENT_SQL = f"""
WITH t AS (
  SELECT department_id, employee_id, {total_comp_sql()} AS total_comp
  FROM employees WHERE salary IS NOT NULL),
r AS (
  SELECT *, CAST(RANK() OVER (PARTITION BY department_id ORDER BY total_comp DESC) AS INTEGER)
            AS comp_rank FROM t)
SELECT department_id, employee_id, total_comp, comp_rank FROM r WHERE comp_rank <= 3
"""

COMPENSATION_COLUMNS = ["employee_id", "first_name", "last_name", "email", "department_name",
                        "job_title", "region_name", "total_comp", "salary_rank"]


def department_geography(departments: DataFrame, locations: DataFrame, countries: DataFrame,
                         regions: DataFrame) -> DataFrame:
    """One row per department with its name, country and region.

    The four organisation tables are small and of fixed size, so they are
    flattened once here (a miss at any hop gives NULL further up the
    chain) and the result is joined to the large employee table in a
    single broadcast join instead of four shuffles.  Spark sizes the raw
    dimension scans from file statistics and broadcasts them itself; the
    flattened result is broadcast by the callers after a row-count check,
    because the planner's estimate for a chain of outer joins is too coarse.
    """
    return (departments.select("department_id", "department_name", "location_id")
            .join(locations.select("location_id", "country_id"), "location_id", "left")
            .join(countries.select("country_id", "region_id", F.col("country_id").alias("_known_country")),
                  "country_id", "left")
            .join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("department_id", "department_name", "location_id",
                    F.col("_known_country").alias("country_id"), "region_id", "region_name"))


def with_department_geography(employees: DataFrame, departments: DataFrame, locations: DataFrame,
                              countries: DataFrame, regions: DataFrame,
                              columns=("department_name", "country_id", "region_name")) -> DataFrame:
    """Employees (all kept) with the requested department and geography columns."""
    geo = department_geography(departments, locations, countries, regions)
    geo = geo.select("department_id", *columns)
    return employees.join(bounded_broadcast(geo), "department_id", "left")


def compensation_analysis(employees: DataFrame, departments: DataFrame, jobs: DataFrame,
                          locations: DataFrame, countries: DataFrame,
                          regions: DataFrame) -> DataFrame:
    """Total pay per employee with department, job and region names and in-department salary rank.

    Every employee is kept.  ``total_comp`` is salary plus salary times the
    commission fraction.  ``salary_rank`` ranks base salary (not total pay)
    highest first among employees sharing a ``department_id`` value (NULL
    departments form one group): ties share a rank and leave a gap, NULL
    salaries come last.
    """
    emp = employees.select("employee_id", "first_name", "last_name", "email", "department_id",
                           "job_id", "salary", "commission_pct")
    emp = emp.withColumn("total_comp", total_comp("salary", "commission_pct"))
    ranked = rank_by_value(emp, ["department_id"], "salary", "salary_rank")
    geo = department_geography(departments, locations, countries, regions)
    return (ranked
            .join(bounded_broadcast(geo.select("department_id", "department_name", "region_name")),
                  "department_id", "left")
            .join(jobs.select("job_id", "job_title"), "job_id", "left")
            .select(*COMPENSATION_COLUMNS))


def top_earners_per_department(employees: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest total-pay employees per department, ties at the cut kept."""
    emp = (employees.where(F.col("salary").isNotNull())
           .select("department_id", "employee_id",
                   total_comp("salary", "commission_pct").alias("total_comp")))
    return (top_k_by_value(emp, ["department_id"], "total_comp", k, "comp_rank",
                           salt_col="employee_id")
            .select("department_id", "employee_id", "total_comp", "comp_rank"))


# Check SQL: salary statistics per department.
DEPARTMENT_PAY_STATS_SQL = f"""
SELECT e.department_id, ANY_VALUE(d.department_name) AS department_name,
       CAST(COUNT(*) AS BIGINT) AS headcount, CAST(COUNT(e.salary) AS BIGINT) AS salaried,
       SUM(e.salary) AS total_salary, AVG(e.salary) AS avg_salary,
       quantile_cont(e.salary, 0.5) AS median_salary,
       MIN(e.salary) AS min_salary, MAX(e.salary) AS max_salary,
       SUM({total_comp_sql('e.salary', 'e.commission_pct')}) AS total_comp_sum
FROM employees e LEFT JOIN departments d ON e.department_id = d.department_id
GROUP BY e.department_id
"""

# Check SQL: each salary against its job's pay band.
COMPA_RATIO_SQL = """
SELECT e.employee_id, e.job_id, e.salary, j.min_salary, j.max_salary,
       e.salary / ((j.min_salary + j.max_salary) / 2) AS compa_ratio,
       CASE WHEN e.salary IS NULL OR j.min_salary IS NULL OR j.max_salary IS NULL THEN NULL
            WHEN e.salary < j.min_salary THEN 'below'
            WHEN e.salary > j.max_salary THEN 'above' ELSE 'within' END AS band_position
FROM employees e LEFT JOIN jobs j ON e.job_id = j.job_id
"""

# Check SQL: salaries more than three population standard deviations from their job mean.
SALARY_OUTLIERS_SQL = """
WITH s AS (
  SELECT job_id, AVG(salary) AS job_mean, STDDEV_POP(salary) AS job_stddev
  FROM employees WHERE job_id IS NOT NULL AND salary IS NOT NULL
  GROUP BY job_id HAVING COUNT(salary) >= 5)
SELECT e.employee_id, e.job_id, e.salary, s.job_mean, s.job_stddev,
       (e.salary - s.job_mean) / s.job_stddev AS z_score
FROM employees e JOIN s ON e.job_id = s.job_id
WHERE e.salary IS NOT NULL AND s.job_stddev > 0
  AND abs((e.salary - s.job_mean) / s.job_stddev) > 3
"""

# Check SQL: commission earners and commission share of total pay per region.
COMMISSION_BY_REGION_SQL = f"""
WITH geo AS ({DEPARTMENT_GEOGRAPHY_SQL})
SELECT g.region_name,
       CAST(COUNT(*) FILTER (WHERE e.commission_pct > 0) AS BIGINT) AS commissioned,
       SUM(e.salary * e.commission_pct) AS commission_total,
       SUM(e.salary * e.commission_pct) / SUM({total_comp_sql('e.salary', 'e.commission_pct')})
         AS commission_share
FROM employees e LEFT JOIN geo g ON e.department_id = g.department_id
WHERE e.salary IS NOT NULL
GROUP BY g.region_name
"""

# Check SQL: headcount and pay rolled up department -> country -> region -> total.
PAY_ROLLUP_BY_GEOGRAPHY_SQL = f"""
WITH geo AS ({DEPARTMENT_GEOGRAPHY_SQL}),
e AS (SELECT e.*, g.country_id, g.region_name
      FROM employees e LEFT JOIN geo g ON e.department_id = g.department_id)
SELECT region_name, country_id, department_id,
       CAST(GROUPING(region_name) + GROUPING(country_id) + GROUPING(department_id) AS INTEGER)
         AS grouping_level,
       CAST(COUNT(*) AS BIGINT) AS headcount, SUM(salary) AS total_salary,
       AVG({total_comp_sql()}) AS avg_total_comp
FROM e GROUP BY ROLLUP (region_name, country_id, department_id)
"""


def department_pay_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount, salaried count and salary total, mean, median, min, max and total pay per department.

    The median is exact; its aggregation buffer holds the distinct salaries
    of a department (salaries are whole hundreds, so that set stays small).
    """
    stats = (employees.groupBy("department_id")
             .agg(F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("salaried"),
                  F.sum("salary").alias("total_salary"), F.avg("salary").alias("avg_salary"),
                  F.median("salary").alias("median_salary"),
                  F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
                  F.sum(total_comp("salary", "commission_pct")).alias("total_comp_sum")))
    return (stats.join(departments.select("department_id", "department_name"), "department_id", "left")
            .select("department_id", "department_name", "headcount", "salaried", "total_salary",
                    "avg_salary", "median_salary", "min_salary", "max_salary", "total_comp_sum"))


def salary_quantiles_approx(employees: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary quartiles and 90th percentile per job (rank error about 1/``accuracy``)."""
    q = F.percentile_approx("salary", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (employees.where(F.col("salary").isNotNull())
            .groupBy("job_id").agg(F.count("salary").alias("n"), q.alias("_q"))
            .select("job_id", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90")))


def compa_ratio(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Each salary against the midpoint and bounds of its job's pay band."""
    band = F.when(F.col("salary").isNull() | F.col("min_salary").isNull()
                  | F.col("max_salary").isNull(), F.lit(None).cast("string")) \
        .when(F.col("salary") < F.col("min_salary"), "below") \
        .when(F.col("salary") > F.col("max_salary"), "above") \
        .otherwise("within")
    return (employees.select("employee_id", "job_id", "salary")
            .join(jobs.select("job_id", "min_salary", "max_salary"), "job_id", "left")
            .select("employee_id", "job_id", "salary", "min_salary", "max_salary",
                    (F.col("salary") / ((F.col("min_salary") + F.col("max_salary")) / 2))
                    .alias("compa_ratio"),
                    band.alias("band_position")))


def salary_outliers(employees: DataFrame, threshold: float = 3.0, min_group: int = 5) -> DataFrame:
    """Employees more than ``threshold`` population standard deviations from their job's mean salary."""
    paid = employees.where(F.col("job_id").isNotNull() & F.col("salary").isNotNull())
    stats = (paid.groupBy("job_id")
             .agg(F.count("salary").alias("_n"), F.avg("salary").alias("job_mean"),
                  F.stddev_pop("salary").alias("job_stddev"))
             .where((F.col("_n") >= min_group) & (F.col("job_stddev") > 0))
             .drop("_n"))
    z = (F.col("salary") - F.col("job_mean")) / F.col("job_stddev")
    return (paid.select("employee_id", "job_id", "salary").join(stats, "job_id")
            .select("employee_id", "job_id", "salary", "job_mean", "job_stddev", z.alias("z_score"))
            .where(F.abs(F.col("z_score")) > threshold))


def commission_by_region(employees: DataFrame, departments: DataFrame, locations: DataFrame,
                         countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Commission earners, commission paid and its share of total pay per region."""
    e = with_department_geography(employees.where(F.col("salary").isNotNull()), departments,
                                  locations, countries, regions, columns=("region_name",))
    commission = F.col("salary") * F.col("commission_pct")
    return (e.groupBy("region_name")
            .agg(F.count_if(F.col("commission_pct") > 0).alias("commissioned"),
                 F.sum(commission).alias("commission_total"),
                 F.sum(total_comp("salary", "commission_pct")).alias("_total_pay"))
            .select("region_name", "commissioned", "commission_total",
                    (F.col("commission_total") / F.col("_total_pay")).alias("commission_share")))


def pay_rollup_by_geography(employees: DataFrame, departments: DataFrame, locations: DataFrame,
                            countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Headcount, salary total and mean total pay from department up to a grand total.

    ``grouping_level`` tells subtotals (1 country, 2 region, 3 grand total)
    apart from real NULL keys at level 0.  Employees are first reduced to
    one row per (region, country, department) with sums and counts, so the
    rollup's expansion works on at most one row per department instead of
    one per employee.
    """
    keys = ["region_name", "country_id", "department_id"]
    e = with_department_geography(employees, departments, locations, countries, regions,
                                  columns=("country_id", "region_name"))
    tc = total_comp("salary", "commission_pct")
    finest = (e.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("salary").alias("_salary"),
                   F.sum(tc).alias("_tc_sum"), F.count(tc).alias("_tc_n")))
    level = (F.grouping("region_name") + F.grouping("country_id")
             + F.grouping("department_id")).cast("int")
    return (finest.rollup(*keys)
            .agg(level.alias("grouping_level"), F.sum("_n").alias("headcount"),
                 F.sum("_salary").alias("total_salary"),
                 F.try_divide(F.sum("_tc_sum"), F.sum("_tc_n")).alias("avg_total_comp")))


def salary_rank(employees: DataFrame) -> DataFrame:
    """(employee_id, department_id, salary, salary_rank): the in-department salary rank step."""
    emp = employees.select("employee_id", "department_id", "salary")
    return rank_by_value(emp, ["department_id"], "salary", "salary_rank")


def join_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with its department name (NULL for a NULL or unknown department)."""
    return (employees.select("employee_id", "department_id")
            .join(departments.select("department_id", "department_name"), "department_id", "left")
            .select("employee_id", "department_id", "department_name"))


def join_job(employees: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every employee with its job title (NULL for a NULL or unknown job)."""
    return (employees.select("employee_id", "job_id")
            .join(jobs.select("job_id", "job_title"), "job_id", "left")
            .select("employee_id", "job_id", "job_title"))


def join_geography(employees: DataFrame, departments: DataFrame, locations: DataFrame,
                   countries: DataFrame, regions: DataFrame) -> DataFrame:
    """Every employee with the country and region reached through department and location."""
    return (with_department_geography(employees.select("employee_id", "department_id"), departments,
                                      locations, countries, regions,
                                      columns=("country_id", "region_name"))
            .select("employee_id", "department_id", "country_id", "region_name"))


# Check SQL: spread of total pay per job and between the job's departments.
PAY_EQUITY_BY_JOB_SQL = f"""
WITH p AS (SELECT job_id, department_id, {total_comp_sql()} AS pay FROM employees
           WHERE job_id IS NOT NULL AND salary IS NOT NULL),
d AS (SELECT job_id, MAX(m) - MIN(m) AS department_gap
      FROM (SELECT job_id, department_id, AVG(pay) AS m FROM p WHERE department_id IS NOT NULL
            GROUP BY job_id, department_id) GROUP BY job_id),
j AS (SELECT job_id, CAST(COUNT(*) AS BIGINT) AS employees, quantile_cont(pay, 0.1) AS p10,
             quantile_cont(pay, 0.9) AS p90 FROM p GROUP BY job_id)
SELECT j.job_id, employees, p10, p90, CASE WHEN p10 > 0 THEN p90 / p10 END AS pay_ratio, department_gap
FROM j LEFT JOIN d ON d.job_id = j.job_id
"""


def pay_equity_by_job(employees: DataFrame) -> DataFrame:
    """Spread of total pay within each job and between its departments.

    Percentiles are exact.  They are taken over (pay, number of employees)
    pairs, so a job held by very many does not gather a row for each of them.
    """
    pay = (employees.where(F.col("job_id").isNotNull() & F.col("salary").isNotNull())
           .select("job_id", "department_id", total_comp().alias("pay")))
    spread = (pay.groupBy("job_id", "pay").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("job_id").agg(F.sum("n").alias("employees"),
                                     F.percentile("pay", [0.1, 0.9], F.col("n")).alias("p")))
    means = (pay.where(F.col("department_id").isNotNull())
             .groupBy("job_id", "department_id").agg(F.avg("pay").alias("mean"))
             .groupBy("job_id").agg((F.max("mean") - F.min("mean")).alias("department_gap")))
    p10, p90 = F.col("p")[0], F.col("p")[1]
    return (spread.join(means, "job_id", "left")
            .select("job_id", "employees", p10.alias("p10"), p90.alias("p90"),
                    F.when(p10 > 0, p90 / p10).alias("pay_ratio"), "department_gap"))
