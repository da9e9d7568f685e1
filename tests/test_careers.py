"""Career paths, course bundles, survival curves and learner estimates against plain Python."""

import datetime as dt
import itertools
from collections import Counter, defaultdict

import pytest

from talentflow.functions.dates import iso_date
from talentflow.functions.text import cleaned
from talentflow.operators import careers, sketches
from talentflow.sources.tables import read_table

HISTORY = "assignment_id long, employee_id long, job_id string, start_date string, end_date string"


def test_survival_curve_worked_by_hand(spark):
    rows = [(1, 1, "A", "2020-01-01", "2020-01-11"), (2, 2, "A", "2020-01-01", "2020-01-21"), (3, 3, "A", "2020-01-01", None),
            (4, 4, "A", "2020-01-26", None), (5, 5, "A", "2020-01-01", "2020-01-05"), (6, 5, "B", "2020-01-05", "2020-01-11"),
            (7, 6, None, "2020-01-01", "2020-01-02"), (8, 7, "A", "2020-03-01", None), (9, 8, "A", None, None)]
    found = careers.tenure_survival_by_job(spark.createDataFrame(rows + rows[:1], HISTORY), as_of="2020-01-31").collect()
    # Of five who started in A, two leave after 10 days; of the two seen for at least 20 days, one leaves then.
    assert {tuple(r) for r in found} == {("A", 10, 4, 2, 0.5), ("A", 20, 2, 1, 0.25), (None, 1, 1, 1, 0.0)}


@pytest.mark.parametrize("share", [0.01, 0.03])
def test_career_paths_match_counting_every_sequence(spark, sf0001, odd, share):
    for root in (sf0001, odd):
        history = read_table(spark, root, "job_history")
        held = defaultdict(set)
        for r in history.withColumn("day", iso_date("start_date")).collect():
            parts = (r.job_id or "").split("_")
            if r.day and len(parts) == 3 and all(parts):
                held[r.employee_id].add((r.day, r.assignment_id, parts[1]))
        paths, number = Counter(), len(held)
        for rows in held.values():
            roles = [role for role, _ in itertools.groupby(row[2] for row in sorted(rows))]
            paths.update({p for n in range(2, len(roles) + 1) for p in itertools.combinations(roles, n)})
        expected = {(">".join(p), n, n / number) for p, n in paths.items() if n >= share * number}
        assert {tuple(r) for r in careers.career_paths(history, share).collect()} == expected and expected


def test_course_bundles_match_counting_every_set(spark, sf0001):
    training = read_table(spark, sf0001, "training_scores")
    done = defaultdict(set)
    for r in training.select("employee_id", "completion_status", cleaned("course_name").alias("course")).collect():
        if r.completion_status == "Completed" and r.employee_id is not None and r.course is not None:
            done[r.employee_id].add(r.course)
    learners, share = len(done), 0.05
    known = {frozenset([c]): n for c, n in Counter(c for courses in done.values() for c in courses).items()}
    level = [s for s, n in known.items() if n >= share * learners]
    expected = set()
    while level:
        level = {a | b for a, b in itertools.combinations(level, 2) if len(a | b) == len(a) + 1}
        known |= {s: sum(s <= courses for courses in done.values()) for s in level}
        level = [s for s in level if known[s] >= share * learners]
        for bundle in level:
            for last in bundle:
                given, n = bundle - {last}, known[bundle]
                expected.add((" + ".join(sorted(given)), last, n, round(n / known[given], 9),
                              round(n / known[given] / known[frozenset([last])] * learners, 9)))
    found = careers.course_bundles(training, share).collect()
    assert {(*r[:3], round(r[3], 9), round(r[4], 9)) for r in found} == expected and len(found) == len(expected) > 0


def test_only_learners_with_larger_bundles_are_searched_for_them(spark, monkeypatch):
    searched = []

    class Search(careers.FPGrowth):
        def fit(self, dataset, params=None):
            searched.append(sorted(sorted(r["items"]) for r in dataset.collect()))
            return super().fit(dataset, params)

    monkeypatch.setattr(careers, "FPGrowth", Search)
    taken = {1: "abc", 2: "abcx", 3: "abd", 4: "bcd", 5: "ad", 6: "ay"}
    rows = [(e, course, "Completed") for e, courses in taken.items() for course in courses]
    training = spark.createDataFrame(rows + rows[:3], "employee_id long, course_name string, completion_status string")
    found = {(r.given_courses, r.next_course): r.learners for r in careers.course_bundles(training, 1 / 3).collect()}
    pairs = {("a", "b"): 3, ("a", "c"): 2, ("a", "d"): 2, ("b", "c"): 3, ("b", "d"): 2}
    assert found == ({p: n for p, n in pairs.items()} | {p[::-1]: n for p, n in pairs.items()}
                     | {("a + b", "c"): 2, ("a + c", "b"): 2, ("b + c", "a"): 2})
    assert searched == [[["a", "b", "c"], ["a", "b", "c"], ["a", "b", "d"]]]
    searched.clear()
    assert careers.course_bundles(training, 0.5).count() == 4 and not searched


def test_learner_estimates_stay_close_for_any_months(spark, sf001):
    training = read_table(spark, sf001, "training_scores")
    stored = sketches.monthly_learner_sketches(training).checkpoint()
    months = defaultdict(set)
    for r in training.select("employee_id", cleaned("course_name").alias("course"), iso_date("training_date").alias("day")).collect():
        if None not in tuple(r):
            months[r.course, r.day.year * 12 + r.day.month - 1].add(r.employee_id)

    def close(found, people):
        return abs(found - len(people)) <= max(5, 0.05 * len(people))

    for length in (1, 12, 200):
        found = {(r.course_key, r.last_month.year * 12 + r.last_month.month - 1): r.learners
                 for r in sketches.rolling_learners(stored, length).collect()}
        assert found.keys() == months.keys()
        assert all(close(n, set().union(*(months.get((c, m - i), ()) for i in range(length)))) for (c, m), n in found.items())
    some = {r.course_key: r.learners for r in sketches.learners_in_period(stored, dt.date(2020, 5, 9), "2021-02-01").collect()}
    for course, n in some.items():
        assert close(n, set().union(*(months.get((course, m), ()) for m in range(2020 * 12 + 4, 2021 * 12 + 2))))
