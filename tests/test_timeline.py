"""Timelines and pay extracts on made-up people."""

import datetime as dt

from talentflow.operators.privacy import anonymous_pay
from talentflow.operators.restatement import restated_top_performers
from talentflow.operators.timeline import assignment_timeline


def test_a_shorter_later_assignment_interrupts_the_one_before(spark):
    rows = [(1, 10, "A", "2024-01-01", None), (1, 11, "B", "2024-02-01", "2024-02-10"),
            (1, 12, "C", "2024-02-05", "2024-02-05"), (1, 12, "C", "2024-02-05", "2024-02-05"),
            (2, 20, "A", "2024-01-01", "2024-01-31"), (2, 21, "A", "2024-02-01", "2024-02-29"),
            (2, 22, "B", "2024-05-01", "2024-05-02"), (2, 23, None, "2024-05-01", "2024-05-01"),
            (3, 30, "A", None, "2024-01-01"), (3, 31, "A", "2024-03-01", "2024-02-01")]
    history = spark.createDataFrame(
        rows, "employee_id long, assignment_id long, job_id string, start_date string, end_date string")
    day = dt.date
    assert sorted((tuple(r) for r in assignment_timeline(history).collect()), key=lambda r: (r[0], r[3])) == [
        (1, 10, "A", day(2024, 1, 1), day(2024, 1, 31)), (1, 11, "B", day(2024, 2, 1), day(2024, 2, 4)),
        (1, 12, "C", day(2024, 2, 5), day(2024, 2, 5)), (1, 11, "B", day(2024, 2, 6), day(2024, 2, 10)),
        (1, 10, "A", day(2024, 2, 11), None),
        (2, 20, "A", day(2024, 1, 1), day(2024, 1, 31)), (2, 21, "A", day(2024, 2, 1), day(2024, 2, 29)),
        (2, 23, None, day(2024, 5, 1), day(2024, 5, 1)), (2, 22, "B", day(2024, 5, 2), day(2024, 5, 2))]


def test_nobody_is_released_in_a_group_below_k(spark):
    people = [(10, "J", 1.0)] * 2 + [(10, "K", 2.0)] + [(11, "K", 3.0)] + [(12, "L", 4.0)] + [(10, "M", 5.0)] + [
        (None, None, 6.0)] + [(13, "J", None)] * 3
    employees = spark.createDataFrame([(*p, None) for p in people],
                                      "department_id long, job_id string, salary double, commission_pct double")
    departments = spark.createDataFrame([(d, str(d), 1) for d in (10, 11, 12)],
                                        "department_id long, department_name string, location_id long")
    locations = spark.createDataFrame([(1, "XX")], "location_id long, country_id string")
    countries = spark.createDataFrame([("XX", 1)], "country_id string, region_id long")
    regions = spark.createDataFrame([(1, "North")], "region_id long, region_name string")
    found = anonymous_pay(employees, departments, locations, countries, regions, k=2).collect()
    # The one person without department is alone in every group and stays out.
    assert sorted((r.level, r.department_id, r.region_name, r.job_id, r.salary) for r in found) == [
        (1, 10, "North", "J", 1.0), (1, 10, "North", "J", 1.0), (2, None, "North", "K", 2.0),
        (2, None, "North", "K", 3.0), (3, None, "North", None, 4.0), (3, None, "North", None, 5.0)]


def test_late_rows_restate_published_figures(spark):
    day, early, late = dt.date(2025, 6, 1), dt.datetime(2026, 1, 31, 23), dt.datetime(2026, 2, 1)
    employees = spark.createDataFrame([(1,), (2,), (3,)], "employee_id long")
    bonuses = spark.createDataFrame(
        [(1, 10.0, day, "Good", early), (1, 30.0, day, "Excellent", late), (1, 30.0, day, "Excellent", late),
         (1, 99.0, dt.date(2026, 1, 1), "Good", late), (2, 5.0, day, "Good", late), (3, 5.0, day, "Good", early)],
        "employee_id long, bonus_amount double, bonus_date date, performance_rating string, ingested_at timestamp")
    training = spark.createDataFrame(
        [(n, 50.0, "2025-06-01", "Completed", early) for n in (1, 2, 3)] + [(3, 90.0, "2025-06-01", "Dropped", late)],
        "employee_id long, training_score double, training_date string, completion_status string, ingested_at timestamp")
    found = {r[0]: tuple(None if v is None else round(v, 6) for v in r[1:])
             for r in restated_top_performers(employees, bonuses, training).collect()}
    assert found == {1: (2, 10.0, 31.6, 70.0, round(14 / 3 * 0.4 + 30, 6)), 2: (1, None, None, 5.0, 31.6)}
