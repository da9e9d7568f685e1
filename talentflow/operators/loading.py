"""Loading of the employee master, the feeds and the assignment history into checked tables.

Copies of a row are loaded once.  Rows that refer to something unknown go to
quarantine with a reason, and what refers to them follows: an employee in an
unknown department takes their bonuses, courses and assignments along.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentflow.operators.joins import bounded_broadcast
from talentflow.sources.catalog import replace_table
from talentflow.sources.workspace import checkpoint_root, scratch_path

LOADED = ("employees", "bonuses", "training_scores", "job_history")

# Check SQL: rows read, repeated, quarantined and loaded per table.
WAREHOUSE_LOAD_SQL = """
WITH e AS (SELECT *, department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments)
                  OR job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs) AS bad
           FROM (SELECT DISTINCT * FROM employees)),
known AS (SELECT DISTINCT employee_id FROM e WHERE NOT bad AND employee_id IS NOT NULL),
checked AS (
  SELECT 'employees' AS table_name, bad FROM e
  UNION ALL SELECT 'bonuses', employee_id IS NULL OR employee_id NOT IN (SELECT * FROM known)
            FROM (SELECT DISTINCT * FROM bonuses)
  UNION ALL SELECT 'training_scores', employee_id IS NULL OR employee_id NOT IN (SELECT * FROM known)
            FROM (SELECT DISTINCT * FROM training_scores)
  UNION ALL SELECT 'job_history', employee_id IS NULL OR employee_id NOT IN (SELECT * FROM known)
                                  OR job_id IS NOT NULL AND job_id NOT IN (SELECT job_id FROM jobs)
            FROM (SELECT DISTINCT * FROM job_history)),
n AS (SELECT 'employees' AS table_name, COUNT(*) AS rows_read FROM employees
      UNION ALL SELECT 'bonuses', COUNT(*) FROM bonuses
      UNION ALL SELECT 'training_scores', COUNT(*) FROM training_scores
      UNION ALL SELECT 'job_history', COUNT(*) FROM job_history)
SELECT table_name, rows_read, rows_read - COUNT(*) AS repeated,
       COUNT(*) FILTER (WHERE bad) AS quarantined, COUNT(*) FILTER (WHERE NOT bad) AS loaded
FROM checked JOIN n USING (table_name) GROUP BY table_name, rows_read
"""


def _known(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Add ``known_<column>``: whether the row's value is among ``ids``; null values are not."""
    name = f"known_{column}"
    values = ids.select(column).where(F.col(column).isNotNull()).distinct().withColumn(name, F.lit(True))
    return rows.join(bounded_broadcast(values), column, "left").withColumn(name, F.coalesce(name, F.lit(False)))


def _checked(rows: DataFrame, references: dict[str, tuple[DataFrame, bool]]) -> DataFrame:
    """Distinct rows with ``copies`` and ``reason``, null where every reference holds.

    ``references`` maps a column to the rows that hold its values and whether
    it must be filled.  The first failing reference is the reason.
    """
    checked = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    reasons = []
    for column, (ids, required) in references.items():
        checked = _known(checked, ids, column)
        what = column.removesuffix("_id")
        if required:
            reasons.append(F.when(F.col(column).isNull(), f"null_{what}"))
        reasons.append(F.when(F.col(column).isNotNull() & ~F.col(f"known_{column}"), f"unknown_{what}"))
    checkpoint_root(rows.sparkSession)
    return checked.select(*rows.columns, "copies", F.coalesce(*reasons).alias("reason")).checkpoint()


def load_warehouse(employees: DataFrame, departments: DataFrame, jobs: DataFrame, bonuses: DataFrame,
                   training: DataFrame, history: DataFrame, database: str = "default",
                   prefix: str = "loaded_", folder: str | None = None) -> DataFrame:
    """Load four checked tables and return (table_name, rows_read, repeated, quarantined, loaded) of each.

    Rows go to the catalog tables ``<database>.<prefix><table>`` and, with a
    reason, ``..._quarantine``; old contents are replaced, so another run on
    the same input gives the same tables.  All rows are checked before the
    first table changes, and any error fails the load.  ``folder`` holds the
    tables' files (a new one for every run, by default a scratch folder).
    """
    folder = folder or scratch_path(employees.sparkSession, "warehouse")
    people = _checked(employees, {"department_id": (departments, False), "job_id": (jobs, False)})
    loaded = people.where("reason is null")
    checked = {"employees": people,
               "bonuses": _checked(bonuses, {"employee_id": (loaded, True)}),
               "training_scores": _checked(training, {"employee_id": (loaded, True)}),
               "job_history": _checked(history, {"employee_id": (loaded, True), "job_id": (jobs, False)})}
    for name, rows in checked.items():
        table = f"{database}.{prefix}{name}"
        replace_table(rows.where("reason is null").drop("copies", "reason"), table, f"{folder}/{name}")
        replace_table(rows.where("reason is not null").drop("copies"), f"{table}_quarantine",
                      f"{folder}/{name}_quarantine")
    counts = [rows.agg(F.lit(name).alias("table_name"), F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_read"),
                       F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
                       F.count("reason").alias("quarantined"), F.count_if(F.col("reason").isNull()).alias("loaded"))
              for name, rows in checked.items()]
    return reduce(DataFrame.union, counts)
