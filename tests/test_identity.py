"""Misspelt people, against a comparison of all pairs."""

import itertools
import random

import pytest

from talentflow.operators import identity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("limit, frequent", [(0, 100), (1, 100), (1, 2), (2, 3)])
def test_pairs_match_comparison_of_all(spark, monkeypatch, limit, frequent):
    monkeypatch.setattr(identity, "FREQUENT", frequent)
    pick = random.Random(limit)
    people = [(1000, "Ann", "Lee", None), (1001, "Ann", "Lee", "  "), (1002, "Åsa ", "ÖST", "a"), (1003, "åsa", "öst", " B\t")]
    for key in range(120):  # made-up people
        texts = [pick.choice(["Jon", "Jo", "Ann"]), pick.choice(["Lee", "Leo", "Li"]), pick.choice(["none@x", "jon@x", "ann@xy"])]
        for _ in range(pick.randint(0, 2)):
            n = pick.randrange(3)
            at = pick.randrange(len(texts[n]) + 1)
            texts[n] = texts[n][:at] + pick.choice(["", "é", "Q"]) + texts[n][at + pick.randint(0, 1):]
        people.append((key, *texts))
    frame = spark.createDataFrame(people, "employee_id long, first_name string, last_name string, email string")
    known = [(key, f"{first.strip()} {last.strip()}".lower(), email.strip().lower())
             for key, first, last, email in people if email and email.strip()]
    expected = {(a[0], b[0], distance(a[1], b[1]), distance(a[2], b[2]))
                for a, b in itertools.combinations(sorted(known), 2)}
    found = identity.possible_duplicate_people(frame, limit).collect()
    assert {tuple(r) for r in found} == {e for e in expected if max(e[2:]) <= limit}
    assert len(found) == len({tuple(r) for r in found})


def test_spellings_are_not_broadcast(spark):
    people = spark.range(2000).selectExpr("id as employee_id", "'Ann' as first_name", "'Lee' as last_name",
                                          "concat('made.up', id, '@x') as email")
    found = identity.possible_duplicate_people(people)
    assert found.count() > 0
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_people_with_like_emails_are_kept_and_once_each(spark, monkeypatch):
    people = spark.range(200).selectExpr("id as employee_id", "'Ann' as first_name", "'Lee' as last_name",
                                         "if(id < 60, 'made.up@x', md5(string(id))) as email")
    kept, checkpoint = [], type(people).checkpoint
    monkeypatch.setattr(type(people), "checkpoint", lambda rows: kept.append(checkpoint(rows)) or kept[-1])
    assert identity.possible_duplicate_people(people).count() == 60 * 59 // 2
    assert [rows.count() for rows in kept] == [200, 60]


def test_repeated_and_missing_numbers_and_names(spark):
    people = [(1, "Ann", None, "a@x"), (1, "Ann", None, "a@x"), (1, "Bob", "Lee", "b@xyz"), (2, "ann", None, "a@xy"),
              (None, "Ann", None, "a@x"), (3, None, None, "b@xyz"), (4, None, "", "B@xyz "), (5, "Ann", None, "")]
    frame = spark.createDataFrame(people, "employee_id long, first_name string, last_name string, email string")
    assert sorted(map(tuple, identity.possible_duplicate_people(frame).collect())) == [(1, 2, 0, 1), (3, 4, 0, 0)]
