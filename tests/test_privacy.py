"""Erasure of personal details, on made-up people."""

from talentflow.operators.privacy import erase_personal_data


def test_only_long_gone_people_lose_their_details(spark):
    people = [(i, "Ann", "Lee", "a@x", "555", 10.0) for i in range(1, 6)]
    employees = spark.createDataFrame(
        people, "employee_id long, first_name string, last_name string, email string, phone_number string, salary double")
    # 1 left long ago, 2 just within the limit, 3 has an open assignment, 4 an unusable end, 5 no history.
    rows = [(1, 1, "2019-12-31"), (1, 1, "2019-12-31"), (2, 2, "2020-01-01"), (3, 3, "2010-01-01"), (4, 3, None), (5, 4, "TBD")]
    history = spark.createDataFrame([(a, e, "Ann", "Lee", "J", "2001-01-01", end) for a, e, end in rows],
                                    "assignment_id long, employee_id long, first_name string, last_name string, "
                                    "job_id string, start_date string, end_date string")
    new, kept = erase_personal_data(employees, history, as_of="2020-01-11", keep_days=10)
    assert sorted(map(tuple, new.collect())) == [(1, None, None, None, None, 10.0), *people[1:]]
    names = [(r.employee_id, r.first_name, r.last_name) for r in kept.collect()]
    assert sorted(names, key=str) == [(1, None, None)] * 2 + [(i, "Ann", "Lee") for i in (2, 3, 3, 4)]
    again = erase_personal_data(new, kept, as_of="2020-01-11", keep_days=10)
    assert sorted(map(tuple, again[0].collect())) == sorted(map(tuple, new.collect()))
