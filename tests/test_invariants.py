"""Invariants that hold on any input: counts match lists, totals add up, nothing is dropped,
and results do not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from talentflow.operators import compensation as comp
from talentflow.operators import history as hist
from talentflow.operators import performance as perf
from talentflow.sources.tables import Warehouse
from tests.conftest import data_root


@pytest.fixture(scope="module")
def w(spark):
    return Warehouse(spark, os.path.join(data_root(), "odd"))


def test_switch_list_length_equals_count(w):
    bad = hist.job_switches(w.job_history).where(F.size("switch_history") != F.col("job_switches"))
    assert bad.count() == 0


def test_overlap_details_add_up(w):
    rows = hist.overlapping_jobs(w.job_history).collect()
    assert rows
    for r in rows:
        assert len(r.overlap_details) == r.total_overlaps
        assert sum(d.overlap_duration_days for d in r.overlap_details) == r.total_overlap_days


def test_compensation_keeps_every_employee(w):
    out = comp.compensation_analysis(w.employees, w.departments, w.jobs, w.locations, w.countries,
                                     w.regions)
    assert out.count() == w.employees.count()
    assert out.select("employee_id").exceptAll(w.employees.select("employee_id")).count() == 0


def _scrambled(df, parts):
    return df.withColumn("_r", F.rand(parts)).repartition(parts).sortWithinPartitions("_r").drop("_r")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts", [1, 7])
def test_results_ignore_partitioning_and_order(w, parts):
    base = perf.top_performers(w.employees, w.bonuses, w.training_scores)
    moved = perf.top_performers(_scrambled(w.employees, parts), _scrambled(w.bonuses, parts),
                                _scrambled(w.training_scores, parts))
    _same(base.select("employee_id", "total_bonus", "performance_score"),
          moved.select("employee_id", "total_bonus", "performance_score"))
    a = hist.job_switches(w.job_history)
    b = hist.job_switches(_scrambled(w.job_history, parts))
    _same(a, b)
    c = hist.overlapping_jobs(w.job_history, as_of="2026-12-31")
    d = hist.overlapping_jobs(_scrambled(w.job_history, parts), as_of="2026-12-31")
    _same(c, d)


def test_skew_safe_history_matches_windows(w):
    _same(hist.job_switches(w.job_history), hist.job_switches(w.job_history, skew_safe=True))
    for partner in ("previous_overlap", "previous_assignment"):
        _same(hist.overlapping_jobs(w.job_history, as_of="2026-12-31", partner=partner),
              hist.overlapping_jobs(w.job_history, as_of="2026-12-31", partner=partner,
                                    skew_safe=True))


def test_skew_safe_spells_match_windows(w):
    _same(hist.job_spells(w.job_history), hist.job_spells(w.job_history, skew_safe=True))
