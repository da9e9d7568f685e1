"""Management-chain analyses against a brute-force walk over small made-up graphs."""

from talentflow.operators import hierarchy as org

SCHEMA = "employee_id long, manager_id long, salary double"

# Chains, an unknown manager (99), a two-person cycle with a tail,
# a self-managed employee and a three-person cycle with a subtree.
EDGES = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5),
         (10, 11), (11, 10), (12, 10), (13, 12),
         (20, 20), (21, 20),
         (30, 31), (31, 32), (32, 30), (33, 32), (34, 33)]


def _frame(spark):
    return spark.createDataFrame([(e, m, 100.0) for e, m in EDGES], SCHEMA)


def _walk(start, mgr):
    path, cur = [start], start
    while True:
        nxt = mgr.get(cur)
        if nxt is None or nxt not in mgr:
            return path, None
        if nxt in path:
            return path, nxt
        path.append(nxt)
        cur = nxt


def test_reporting_levels(spark):
    mgr = dict(EDGES)
    got = {r.employee_id: (r.level, r.top_id) for r in org.reporting_levels(_frame(spark)).collect()}
    for e in mgr:
        path, loop = _walk(e, mgr)
        expected = (None, None) if loop is not None else (len(path) - 1, path[-1])
        assert got[e] == expected, e


def test_reporting_cycles(spark):
    got = {r.employee_id: (r.cycle_id, r.cycle_length)
           for r in org.reporting_cycles(_frame(spark)).collect()}
    assert got == {10: (10, 2), 11: (10, 2), 20: (20, 1),
                   30: (30, 3), 31: (30, 3), 32: (30, 3)}


def test_subtree_headcount(spark):
    mgr = dict(EDGES)
    got = {r.manager_id: (r.direct_reports, r.total_reports)
           for r in org.subtree_headcount(_frame(spark)).collect()}
    expected = {}
    for m in {v for v in mgr.values() if v in mgr}:
        direct = sum(1 for v in mgr.values() if v == m)
        below = set()
        for e in mgr:
            path, loop = _walk(e, mgr)
            chain = path[1:] + ([] if loop is None else [loop])
            if m in chain and e != m:
                below.add(e)
        expected[m] = (direct, len(below))
    assert got == expected


def test_chains_of_any_depth(spark):
    """A chain of 20,000 employees with 100 more under its last member."""
    people = spark.range(1, 20_101).selectExpr(
        "id as employee_id", "case when id = 1 then null when id <= 20000 then id - 1 else 20000 end as manager_id")
    chains = org.climb(org.manager_edges(people))
    levels = {r.employee_id: (r.level, r.top_id) for r in chains.levels.where(
        "employee_id in (1, 20000, 20100)").collect()}
    assert levels == {1: (0, 1), 20_000: (19_999, 1), 20_100: (20_000, 1)}
    assert len(chains.reports) == 15 and chains.loops == 0  # log2 of the depth
    total: dict[int, int] = {}
    for part in chains.reports:
        for row in part.where("employee_id in (1, 10000, 20000)").collect():
            total[row.employee_id] = total.get(row.employee_id, 0) + row.size
    assert total == {1: 20_099, 10_000: 10_100, 20_000: 100}


def test_long_tail_into_a_cycle(spark):
    people = spark.range(1, 31).selectExpr(
        "id as employee_id", "case when id = 1 then 3 else id - 1 end as manager_id")
    assert {r.employee_id for r in org.reporting_cycles(people).collect()} == {1, 2, 3}
    total = {r.manager_id: r.total_reports for r in org.subtree_headcount(people).collect()}
    assert (total[1], total[3], total[4], total[29]) == (29, 29, 26, 1)
