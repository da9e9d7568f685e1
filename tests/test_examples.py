"""Small hand-built cases with known answers, including NULLs and ties."""

import datetime as dt

import pytest

from talentflow.operators import compensation as comp
from talentflow.operators import history as hist
from talentflow.operators import performance as perf
from talentflow.operators import retention as ret

EMP_PERF = "employee_id long, first_name string, last_name string, department_id long, job_id string"
BONUS = "employee_id long, bonus_amount double, performance_rating string"
TRAIN = "employee_id long, training_score double, completion_status string"
HIST = ("assignment_id long, employee_id long, first_name string, last_name string, job_id string, "
        "start_date string, end_date string")
AS_OF = dt.date(2023, 12, 31)


def by_id(df, key="employee_id"):
    return {r[key]: r for r in df.collect()}


def test_top_performers_scores(spark):
    """Unfinished courses do not count; a bonus or a completed course alone is not enough."""
    e = spark.createDataFrame([(31, "Ines", "Roth", 4, "CHEF"), (32, "Tomas", "Berg", 4, "CHEF"),
                               (33, "Mila", "Kurz", None, None)], EMP_PERF)
    b = spark.createDataFrame([(31, 250.0, "Excellent"), (31, 125.0, "Average"), (32, 900.0, "Good")], BONUS)
    t = spark.createDataFrame([(31, 64.0, "Completed"), (31, 76.0, "Completed"), (31, 5.0, "Dropped"),
                               (32, 99.0, "Failed"), (33, 88.0, "Completed")], TRAIN)
    rows = by_id(perf.top_performers(e, b, t))
    assert set(rows) == {31}
    assert (rows[31].total_bonus, rows[31].performance_score, rows[31].avg_training_score) == (375.0, 4.0, 70.0)
    assert rows[31].composite_score == pytest.approx(0.4 * 4.0 + 0.6 * 70.0)


def test_top_performers_empty_feeds(spark):
    e = spark.createDataFrame([(58, "Ines", "Vik", None, "ANALYST"), (59, "Ola", "Ek", 7, None)], EMP_PERF)
    awards = spark.createDataFrame([(58, 400.0, "Good"), (59, None, None)], BONUS)
    courses = spark.createDataFrame([(58, 65.0, "Completed"), (59, 70.0, "Failed")], TRAIN)
    assert perf.top_performers(e, awards.where("false"), courses).count() == 0
    assert perf.top_performers(e, awards, courses.where("false")).count() == 0
    assert [r.employee_id for r in perf.top_performers(e, awards, courses).collect()] == [58]


def test_unlisted_ratings_earn_two_points_and_only_exact_completions_count(spark):
    e = spark.createDataFrame([(58, "Ines", "Vik", 7, "ANALYST")], EMP_PERF)
    awards = [(58, 75.0, rating) for rating in ("Outstanding", "GOOD", "Average ", "", "Poor")]
    courses = [(58, 65.0, "Completed"), (58, 35.0, "Completed "), (58, 5.0, "COMPLETED"), (58, 80.0, None)]
    row = perf.top_performers(e, spark.createDataFrame(awards, BONUS), spark.createDataFrame(courses, TRAIN)).first()
    assert (row.total_bonus, row.performance_score, row.avg_training_score) == (375.0, 2.0, 65.0)
    assert row.composite_score == pytest.approx(0.4 * 2 + 0.6 * 65)


def test_all_null_completed_scores_keep_employee(spark):
    e = spark.createDataFrame([(1, "A", "B", 1, "J")], EMP_PERF)
    b = spark.createDataFrame([(1, None, "Good")], BONUS)
    t = spark.createDataFrame([(1, None, "Completed")], TRAIN)
    row = perf.top_performers(e, b, t).first()
    assert row.total_bonus is None and row.avg_training_score is None and row.composite_score is None


EMP_COMP = ("employee_id long, first_name string, last_name string, email string, department_id long, "
            "job_id string, salary double, commission_pct double")


def _dims(spark):
    """Legal sits in Norway; Research in a country whose region is unknown; Design has no site."""
    d = spark.createDataFrame([(41, "Legal", 7), (42, "Research", 8), (43, "Design", None)],
                              "department_id long, department_name string, location_id long")
    j = spark.createDataFrame([("COUNSEL", "Counsel"), ("ANALYST", "Analyst")], "job_id string, job_title string")
    loc = spark.createDataFrame([(7, "NO"), (8, "JP")], "location_id long, country_id string")
    c = spark.createDataFrame([("NO", 5), ("JP", 66)], "country_id string, region_id long")
    r = spark.createDataFrame([(5, "Nordics")], "region_id long, region_name string")
    return d, j, loc, c, r


def test_compensation_analysis(spark):
    e = spark.createDataFrame([(11, "a", "b", "x", 41, "COUNSEL", 40000.0, 0.25),
                               (12, "a", "b", "x", 41, "ANALYST", 49000.0, None),
                               (13, "a", "b", "x", 42, "ANALYST", 30000.0, 0.0),
                               (14, "a", "b", "x", 43, "ANALYST", 20000.0, None)], EMP_COMP)
    rows = by_id(comp.compensation_analysis(e, *_dims(spark)))
    # Rank follows salary, not total pay.
    assert (rows[11].total_comp, rows[11].salary_rank, rows[11].region_name) == (50000.0, 2, "Nordics")
    assert (rows[12].total_comp, rows[12].salary_rank, rows[12].job_title) == (49000.0, 1, "Analyst")
    assert (rows[13].department_name, rows[13].region_name) == ("Research", None)
    assert (rows[14].department_name, rows[14].region_name, rows[14].salary_rank) == ("Design", None, 1)


def test_compensation_null_department_and_ties(spark):
    e = spark.createDataFrame([(1, "a", "b", "x", None, "COUNSEL", 50000.0, None),
                               (2, "a", "b", "x", 41, "COUNSEL", 100.0, None),
                               (3, "a", "b", "x", 41, "COUNSEL", 100.0, None),
                               (4, "a", "b", "x", 41, "COUNSEL", 90.0, 0.5),
                               (5, "a", "b", "x", 41, "JOB9", None, None)], EMP_COMP)
    rows = by_id(comp.compensation_analysis(e, *_dims(spark)))
    assert rows[1].department_name is None and rows[1].salary_rank == 1 and rows[1].total_comp == 50000.0
    assert [rows[i].salary_rank for i in (2, 3, 4, 5)] == [1, 1, 3, 4]
    assert rows[4].total_comp == 135.0
    assert rows[5].job_title is None and rows[5].total_comp is None


def _hist(spark, rows):
    return spark.createDataFrame(rows, HIST)


def test_overlapping_jobs_end_day_excluded(spark):
    """One overlap, two overlaps in a row, and a change without overlap."""
    h = _hist(spark, [(21, 5, "P", "Q", "COOK", "2021-03-10", "2021-09-20"),
                      (22, 5, "P", "Q", "BAKER", "2021-09-01", "2022-02-01"),
                      (23, 6, "R", "S", "COOK", "2020-01-01", "2020-06-01"),
                      (24, 6, "R", "S", "BAKER", "2020-05-02", "2020-08-01"),
                      (25, 6, "R", "S", "GUARD", "2020-07-22", "2020-12-01"),
                      (26, 7, "T", "U", "COOK", "2020-01-01", "2020-02-01"),
                      (27, 7, "T", "U", "GUARD", "2020-02-02", None)])
    rows = by_id(hist.overlapping_jobs(h, as_of=AS_OF))
    assert {k: (r.total_overlaps, r.total_overlap_days) for k, r in rows.items()} == {5: (1, 19), 6: (2, 40)}
    assert rows[5].overlap_details[0].overlapping_job_id is None
    inclusive = by_id(hist.overlapping_jobs(h, as_of=AS_OF, inclusive_days=True))
    assert inclusive[5].total_overlap_days == 20 and inclusive[6].total_overlap_days == 42
    partner = by_id(hist.overlapping_jobs(h, as_of=AS_OF, partner="previous_assignment"))
    assert partner[5].overlap_details[0].overlapping_job_id == "COOK"


def test_headcount_before_the_first_month_is_empty(spark):
    h = _hist(spark, [(1, 1, "P", "Q", "COOK", "2015-03-10", None)])
    assert hist.headcount_by_month(h, as_of=dt.date(2016, 1, 15)).count() == 0
    assert hist.headcount_by_month(h, as_of=dt.date(2016, 2, 15)).count() == 1


def test_only_moves_within_a_family_are_promotions(spark):
    h = _hist(spark, [(1, 1, "P", "Q", "SLS_REP_1", "2020-01-01", None), (2, 1, "P", "Q", "SLS_REP_2", "2021-01-01", None),
                      (3, 1, "P", "Q", "ENG_DEV_3", "2022-01-01", None)])
    assert [(r.job_family, r.from_level, r.to_level) for r in hist.level_progression(h).collect()] == [("SLS", 1, 2)]


def test_unknown_country_is_null(spark):
    d, _, _, c, r = _dims(spark)
    sites = spark.createDataFrame([(7, "ZZ"), (8, "JP")], "location_id long, country_id string")
    found = {x.department_id: x.country_id for x in comp.department_geography(d, sites, c, r).collect()}
    assert found == {41: None, 42: "JP", 43: None}


def test_open_assignments_overlap_until_the_reporting_date_and_touching_ones_do_not(spark):
    h = _hist(spark, [(71, 20, "Ola", "Ek", "COOK", "2023-10-02", None),
                      (72, 20, "Ola", "Ek", "CHEF", "2023-11-20", None),
                      (73, 21, "Ines", "Vik", "COOK", "2022-02-01", "2022-08-15"),
                      (74, 21, "Ines", "Vik", "CHEF", "2022-08-15", "2022-09-30"),
                      *[(75, 22, "Bo", "Lind", "COOK", "soon", "2022-09-30")] * 2])
    (row,) = hist.overlapping_jobs(h, as_of=AS_OF).collect()
    (detail,) = row.overlap_details
    assert (row.employee_id, detail.current_job_id, detail.overlapping_job_id) == (20, "CHEF", None)
    assert detail.end_date == AS_OF and detail.overlap_duration_days == (AS_OF - dt.date(2023, 11, 20)).days
    assert hist.overlapping_jobs(h.where("false"), as_of=AS_OF).count() == 0


def test_only_neighbours_compared_and_any_earlier_catches_nested(spark):
    h = _hist(spark, [(1, 1, "A", "B", "A", "2023-01-01", "2023-12-31"),
                      (2, 1, "A", "B", "B", "2023-02-01", "2023-03-01"),
                      (3, 1, "A", "B", "C", "2023-06-01", "2023-07-01")])
    rows = hist.overlapping_jobs(h, as_of=AS_OF).collect()
    assert rows[0].total_overlaps == 1 and rows[0].total_overlap_days == 28
    any_earlier = {r.assignment_id for r in hist.overlaps_any_earlier(h, as_of=AS_OF).collect()}
    assert any_earlier == {2, 3}


def test_job_switches_return_and_null_break(spark):
    h = _hist(spark, [(1, 1, "x", "y", "A", "2020-01-01", None),
                      (2, 1, "x", "y", "A", "2020-02-01", None),
                      (3, 1, "x", "y", "B", "2020-03-01", None),
                      (4, 1, "x", "y", "A", "2020-04-01", None),
                      (4, 1, "x", "y", "A", "2020-04-01", None),
                      (5, 2, "x", "y", "A", "2020-01-01", None),
                      (6, 2, "x", "y", None, "2020-02-01", None),
                      (7, 2, "x", "y", "B", "2020-03-01", None)])
    rows = by_id(hist.job_switches(h))
    assert rows[1].job_switches == 2
    assert [(s.old_job_id, s.new_job_id, s.switch_date) for s in rows[1].switch_history] == [
        ("A", "B", dt.date(2020, 3, 1)), ("B", "A", dt.date(2020, 4, 1))]
    assert rows[2].job_switches == 0 and rows[2].switch_history == []


def _retention_inputs(spark, switches):
    e = spark.createDataFrame([(1, "a", "b", 1, "J", "2019-12-31"), (2, "c", "d", 1, "J", "2021-12-31")],
                              EMP_PERF + ", hire_date string")
    b = spark.createDataFrame([(1, 1.0, "Excellent"), (1, 1.0, "Good"), (2, 1.0, "Average")], BONUS)
    t = spark.createDataFrame([(1, 90.0, "Completed"), (2, 90.0, "Completed")], TRAIN)
    s = spark.createDataFrame(switches, "employee_id long, job_switches long")
    return e, b, t, s


def test_retention_scores(spark):
    e, b, t, s = _retention_inputs(spark, [(1, 0), (2, 2)])
    rows = by_id(ret.retention_metrics(e, b, t, switches=s, as_of=AS_OF))
    assert rows[1].tenure_months == 48.0 and rows[2].tenure_months == 24.0
    assert rows[1].retention_score == 0.94 and rows[2].retention_score == 0.55


def test_retention_zero_maximum(spark):
    e, b, t, s = _retention_inputs(spark, [(1, 0), (2, 0)])
    rows = by_id(ret.retention_metrics(e, b, t, switches=s, as_of=AS_OF))
    assert rows[1].retention_score is None and rows[2].retention_score is None
    rows = by_id(ret.retention_metrics(e, b, t, switches=s, as_of=AS_OF, zero_max_ratio=0.0))
    assert rows[1].retention_score == 0.94 and rows[2].retention_score == 0.75


def test_retention_missing_switches_count_zero(spark):
    e, b, t, s = _retention_inputs(spark, [(2, 2)])
    rows = by_id(ret.retention_metrics(e, b, t, switches=s, as_of=AS_OF))
    assert rows[1].job_switches == 0 and rows[1].retention_score == 0.94


def test_iso_dates_reject_other_layouts(spark):
    from talentflow.functions.dates import iso_date
    df = spark.createDataFrame([("2020-01-31",), ("2019-02-30",), ("31/01/2020",), (" 2020-01-01",),
                                ("TBD",), (None,), ("2020-1-1",)], "d string")
    got = [r[0] for r in df.select(iso_date("d")).collect()]
    assert got == [dt.date(2020, 1, 31), None, None, None, None, None, None]
