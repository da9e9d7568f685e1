"""Organisation analyses over the employee master: hires and the management chain.

``manager_id`` links form a functional graph (each employee has at most one
manager) that may contain unknown managers and cycles.  Chain questions
are answered with iterative DataFrame joins:

* :func:`climb` uses pointer doubling: every round replaces each employee's
  pointer by its pointer's pointer and adds up the employees below, so a
  chain of length L is resolved in about log2(L) join rounds.  Employees
  whose chain has reached its top leave the loop.
* Employees on cycles are what remains when no chain reaches a top any more
  and everyone left is pointed at by someone left.

Each round's result is written to the cluster's shared checkpoint
folder, which keeps the lineage short and lets a lost executor's work be
recovered from the last round instead of from the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.functions.dates import iso_date
from talentflow.functions.sqltext import iso_date_sql
from talentflow.sources.workspace import scratch_path

SALTS = 16  # copies of a looked-up row, so that a row wanted by very many is not read by one task

# Check SQL: hires per department and year with a running total.
HIRES_BY_YEAR_SQL = f"""
WITH h AS (
  SELECT department_id, CAST(year({iso_date_sql('hire_date')}) AS INTEGER) AS hire_year,
         CAST(COUNT(*) AS BIGINT) AS hires
  FROM employees WHERE {iso_date_sql('hire_date')} IS NOT NULL
  GROUP BY department_id, year({iso_date_sql('hire_date')}))
SELECT department_id, hire_year, hires,
       CAST(SUM(hires) OVER (PARTITION BY department_id ORDER BY hire_year) AS BIGINT)
         AS cumulative_hires
FROM h
"""

# Check SQL: direct reports per manager id.
MANAGER_SPAN_SQL = """
SELECT r.manager_id, CAST(COUNT(*) AS BIGINT) AS direct_reports,
       COALESCE(BOOL_OR(m.employee_id IS NOT NULL), FALSE) AS manager_known,
       AVG(r.salary) AS avg_report_salary
FROM employees r LEFT JOIN (SELECT employee_id FROM employees) m ON r.manager_id = m.employee_id
WHERE r.manager_id IS NOT NULL
GROUP BY r.manager_id
"""

# Check SQL: employees paid more than their manager.
MANAGER_PAY_INVERSION_SQL = """
SELECT e.employee_id, e.manager_id, e.salary, m.salary AS manager_salary,
       e.salary - m.salary AS gap
FROM employees e JOIN employees m ON e.manager_id = m.employee_id
WHERE e.salary IS NOT NULL AND m.salary IS NOT NULL AND e.salary > m.salary
"""

# Check SQL: depth and top of every employee's management chain (cycles give NULL).
REPORTING_LEVELS_SQL = """
WITH RECURSIVE edges AS (
  SELECT e.employee_id, CASE WHEN m.employee_id IS NULL THEN NULL ELSE e.manager_id END AS next_id
  FROM employees e LEFT JOIN (SELECT employee_id FROM employees) m ON e.manager_id = m.employee_id),
walk(start_id, cur_id, depth, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM edges
  UNION ALL
  SELECT w.start_id, ed.next_id, w.depth + 1, list_append(w.path, ed.next_id)
  FROM walk w JOIN edges ed ON ed.employee_id = w.cur_id
  WHERE ed.next_id IS NOT NULL AND NOT list_contains(w.path, ed.next_id)),
last AS (
  SELECT w.start_id, w.cur_id, w.depth, ed.next_id
  FROM walk w JOIN edges ed ON ed.employee_id = w.cur_id
  QUALIFY ROW_NUMBER() OVER (PARTITION BY w.start_id ORDER BY w.depth DESC) = 1)
SELECT start_id AS employee_id,
       CASE WHEN next_id IS NULL THEN CAST(depth AS INTEGER) END AS level,
       CASE WHEN next_id IS NULL THEN cur_id END AS top_id
FROM last
"""

# Check SQL: employees on a management cycle.
REPORTING_CYCLES_SQL = """
WITH RECURSIVE edges AS (
  SELECT e.employee_id, e.manager_id AS next_id
  FROM employees e JOIN (SELECT employee_id FROM employees) m ON e.manager_id = m.employee_id),
walk(start_id, cur_id, path) AS (
  SELECT employee_id, employee_id, [employee_id] FROM edges
  UNION ALL
  SELECT w.start_id, ed.next_id, list_append(w.path, ed.next_id)
  FROM walk w JOIN edges ed ON ed.employee_id = w.cur_id
  WHERE NOT list_contains(list_slice(w.path, 1, len(w.path) - 1), w.cur_id)
    AND len(w.path) <= (SELECT COUNT(*) FROM edges) + 1),
cyc AS (
  SELECT DISTINCT start_id AS employee_id, path FROM walk
  WHERE cur_id = start_id AND len(path) > 1)
SELECT employee_id, list_min(path) AS cycle_id, CAST(len(path) - 1 AS INTEGER) AS cycle_length
FROM cyc
"""

# Check SQL: direct and total reports per manager, cycles allowed.
SUBTREE_HEADCOUNT_SQL = """
WITH RECURSIVE edges AS (
  SELECT e.employee_id, e.manager_id AS next_id
  FROM employees e JOIN (SELECT employee_id FROM employees) m ON e.manager_id = m.employee_id),
up(start_id, anc_id) AS (
  SELECT employee_id, next_id FROM edges
  UNION
  SELECT u.start_id, ed.next_id FROM up u JOIN edges ed ON ed.employee_id = u.anc_id),
mgr AS (SELECT manager_id, COUNT(*) AS direct_reports FROM employees
        WHERE manager_id IS NOT NULL AND manager_id IN (SELECT employee_id FROM employees)
        GROUP BY manager_id)
SELECT mgr.manager_id, CAST(mgr.direct_reports AS BIGINT) AS direct_reports,
       CAST(COUNT(DISTINCT u.start_id) FILTER (WHERE u.start_id <> mgr.manager_id) AS BIGINT)
         AS total_reports
FROM mgr LEFT JOIN up u ON u.anc_id = mgr.manager_id
GROUP BY mgr.manager_id, mgr.direct_reports
"""


def hires_by_year(employees: DataFrame) -> DataFrame:
    """Hires per department and calendar year with the department's running total."""
    hires = (employees.select("department_id", F.year(iso_date("hire_date")).alias("hire_year"))
             .where(F.col("hire_year").isNotNull())
             .groupBy("department_id", "hire_year").agg(F.count(F.lit(1)).alias("hires")))
    running = (Window.partitionBy("department_id").orderBy("hire_year")
               .rowsBetween(Window.unboundedPreceding, 0))
    return hires.withColumn("cumulative_hires", F.sum("hires").over(running))


def manager_span(employees: DataFrame) -> DataFrame:
    """Direct reports per manager id, whether that id is an employee, and mean report salary."""
    spans = (employees.where(F.col("manager_id").isNotNull())
             .groupBy("manager_id")
             .agg(F.count(F.lit(1)).alias("direct_reports"),
                  F.avg("salary").alias("avg_report_salary")))
    known = employees.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    return (spans.join(known, "manager_id", "left")
            .select("manager_id", "direct_reports",
                    F.coalesce(F.col("_known"), F.lit(False)).alias("manager_known"),
                    "avg_report_salary"))


def manager_pay_inversion(employees: DataFrame) -> DataFrame:
    """Employees with a higher base salary than their (known) manager."""
    managers = employees.select(F.col("employee_id").alias("manager_id"),
                                F.col("salary").alias("manager_salary"))
    return (employees.select("employee_id", "manager_id", "salary")
            .join(managers, "manager_id")
            .where(F.col("salary").isNotNull() & F.col("manager_salary").isNotNull()
                   & (F.col("salary") > F.col("manager_salary")))
            .select("employee_id", "manager_id", "salary", "manager_salary",
                    (F.col("salary") - F.col("manager_salary")).alias("gap")))


def _look_up(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Left join of ``rows`` with the one row of ``table`` that has the same ``key``.

    Very many employees may share a key (a chain top, a large team's
    manager), so each row of ``table`` is copied SALTS times and the rows that
    want it are spread over the copies.  ``table`` should hold wanted rows only.
    """
    copies = (table.withColumn("_salt", F.explode(F.array(*[F.lit(i).cast("long") for i in range(SALTS)]))))
    return (rows.withColumn("_salt", F.pmod(F.xxhash64("employee_id"), F.lit(SALTS)))
            .join(copies, [key, "_salt"], "left").drop("_salt"))


def manager_edges(employees: DataFrame) -> DataFrame:
    """(employee_id, next_id): the manager when it is a known employee, else NULL (a chain top)."""
    managers = employees.select(F.col("manager_id").alias("next_id")).distinct()
    ids = (employees.select(F.col("employee_id").alias("next_id"), F.lit(True).alias("_known"))
           .join(managers, "next_id"))
    return (_look_up(employees.select("employee_id", F.col("manager_id").alias("next_id")), "next_id", ids)
            .select("employee_id", F.when(F.col("_known"), F.col("next_id")).alias("next_id")))


def _pin(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back.

    A checkpoint would keep what the planner knows of the rows' order, which
    grows with every round until planning takes longer than the work.
    """
    path = scratch_path(df.sparkSession, "chains")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class Chains:
    """Resolved management chains: what pointer doubling leaves behind."""

    levels: DataFrame  # employee_id, level, top_id of employees whose chain has a top
    looping: DataFrame  # employee_id, ptr of employees whose chain runs into a cycle
    loops: int  # number of looping employees
    reports: list[DataFrame]  # employee_id, size: parts that add up to everyone below an employee


def climb(edges: DataFrame) -> Chains:
    """Follow all chains of (employee_id, next_id) at once, twice as far in every round.

    In round k each remaining employee points 2^k links up and knows how many
    employees are less than 2^k links below, itself included.  Adding that
    number to the employee pointed at counts everyone below exactly once.
    Employees whose pointer would pass the top leave the loop, so it ends
    after log2(longest chain) rounds.  As long as a chain with a top remains,
    every round finishes someone; when none does, only cycles are left.
    """
    start = _pin(edges)
    levels = start.where(F.col("next_id").isNull()).select(
        "employee_id", F.lit(0).cast("long").alias("level"), F.col("employee_id").alias("top_id"))
    going = start.where(F.col("next_id").isNotNull()).select(
        "employee_id", F.col("next_id").alias("ptr"), F.lit(1).cast("long").alias("size"))
    left, step, reports = going.count(), 1, []
    while left:
        gains = _pin(going.groupBy(F.col("ptr").alias("employee_id")).agg(F.sum("size").alias("size")))
        reports.append(gains)
        ahead = (going.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_next"))
                 .unionByName(levels.withColumnRenamed("employee_id", "ptr"), allowMissingColumns=True))
        wanted = ahead.join(gains.select(F.col("employee_id").alias("ptr")), "ptr")
        moved = _pin(_look_up(going, "ptr", wanted)
                     .join(gains.withColumnRenamed("size", "_gain"), "employee_id", "left")
                     .select("employee_id", F.col("_next").alias("ptr"),
                             (F.col("size") + F.coalesce("_gain", F.lit(0))).alias("size"),
                             (F.col("level") + step).alias("level"), "top_id"))
        levels = levels.unionByName(moved.where(F.col("ptr").isNull()).select("employee_id", "level", "top_id"))
        going = moved.where(F.col("ptr").isNotNull()).select("employee_id", "ptr", "size")
        before, left, step = left, going.count(), step * 2
        if left == before:
            break
    return Chains(levels, going.select("employee_id", "ptr"), left, reports)


def reporting_levels(employees: DataFrame) -> DataFrame:
    """Depth of every employee below the top of their chain, and that top; NULL on cycles."""
    chains = climb(manager_edges(employees))
    return (chains.levels.unionByName(chains.looping.select("employee_id"), allowMissingColumns=True)
            .select("employee_id", F.col("level").cast("int").alias("level"), "top_id"))


def _cycle_members(chains: Chains) -> DataFrame:
    """Employees on a cycle.

    Only employees that someone points at can be on one.  The others are
    dropped and the pointers doubled until everyone left is pointed at.
    """
    ring, size = chains.looping, chains.loops
    while size:
        kept = _pin(ring.join(ring.select(F.col("ptr").alias("employee_id")).distinct(), "employee_id", "left_semi"))
        before, size = size, kept.count()
        if size == before:
            return kept.select("employee_id")
        hop = kept.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_next"))
        ring = _pin(_look_up(kept, "ptr", hop).select("employee_id", F.col("_next").alias("ptr")))
    return ring.select("employee_id")


def reporting_cycles(employees: DataFrame) -> DataFrame:
    """Employees whose chain of managers returns to themselves, with cycle id and length.

    The cycle id (smallest member) is found by min-label doubling around
    the cycle: after k rounds each member knows the minimum of the next
    2^k members, which covers the cycle once 2^k reaches its length.
    """
    edges = _pin(manager_edges(employees))
    return _cycles(edges, _cycle_members(climb(edges)))


def _cycles(edges: DataFrame, members: DataFrame) -> DataFrame:
    ring = _pin(members.join(edges, "employee_id")
                .select("employee_id", F.col("next_id").alias("ptr"),
                        F.least("employee_id", "next_id").alias("label")))
    changed = ring.limit(1).count()
    while changed:
        hop = ring.select(F.col("employee_id").alias("ptr"), F.col("ptr").alias("_ptr2"),
                          F.col("label").alias("_label2"))
        ring = _pin(ring.join(hop, "ptr")
                    .select("employee_id", F.col("_ptr2").alias("ptr"), F.least("label", "_label2").alias("label"),
                            (F.col("_label2") < F.col("label")).alias("_changed")))
        changed = ring.where("_changed").limit(1).count()
    sizes = ring.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return (ring.join(sizes, "label")
            .select("employee_id", F.col("label").alias("cycle_id"), "cycle_length"))


def _added(parts: list[DataFrame], nobody: DataFrame) -> DataFrame:
    """(employee_id, tree_size): the sum of all parts per employee."""
    rows = nobody.select("employee_id", F.lit(0).cast("long").alias("size")).limit(0)
    for part in parts:
        rows = rows.unionByName(part)
    return rows.groupBy("employee_id").agg(F.sum("size").alias("tree_size"))


def subtree_headcount(employees: DataFrame) -> DataFrame:
    """Direct reports and everyone below at any depth, for every employee who manages someone.

    Chains that run into a cycle are climbed a second time with the cycle's
    members as their tops.  A cycle member counts all other members of its
    cycle plus everything hanging below any member.
    """
    edges = _pin(manager_edges(employees))
    chains = climb(edges)
    tree = _added(chains.reports, edges)
    direct = (employees.groupBy(F.col("manager_id").alias("employee_id")).agg(F.count(F.lit(1)).alias("direct_reports"))
              .join(edges.select("employee_id"), "employee_id"))
    if not chains.loops:
        return (direct.join(tree, "employee_id")
                .select(F.col("employee_id").alias("manager_id"), "direct_reports", F.col("tree_size").alias("total_reports")))
    members = _pin(_cycle_members(chains))
    cut = (edges.join(chains.looping.select("employee_id"), "employee_id")
           .join(members.withColumn("_on_cycle", F.lit(True)), "employee_id", "left")
           .select("employee_id", F.when(F.col("_on_cycle").isNull(), F.col("next_id")).alias("next_id")))
    hanging = _added(climb(cut).reports, edges)
    tree = tree.join(chains.looping, "employee_id", "left_anti").unionByName(hanging)
    cycles = _cycles(edges, members).join(hanging, "employee_id", "left")
    totals = cycles.groupBy("cycle_id").agg(F.sum(F.coalesce("tree_size", F.lit(0)) + 1).alias("_all"))
    on_cycle = cycles.join(totals, "cycle_id").select("employee_id", (F.col("_all") - 1).alias("_others"))
    return (direct.join(tree, "employee_id", "left").join(on_cycle, "employee_id", "left")
            .select(F.col("employee_id").alias("manager_id"), "direct_reports",
                    F.coalesce("_others", "tree_size", F.lit(0)).cast("long").alias("total_reports")))
