"""Loading into checked tables, on made-up people."""

from talentflow.operators.loading import LOADED, load_warehouse


def test_rejected_people_take_their_rows_along_and_a_second_run_changes_nothing(spark, tmp_path):
    employees = spark.createDataFrame(
        [(1, 10, "J1"), (1, 10, "J1"), (2, 99, "J1"), (3, None, None), (4, 10, "j1"), (None, 10, "J1")],
        "employee_id long, department_id long, job_id string")
    departments = spark.createDataFrame([(10,), (None,)], "department_id long")
    jobs = spark.createDataFrame([("J1",), ("J2",)], "job_id string")
    bonuses = spark.createDataFrame([(1, 5.0), (1, 5.0), (2, 5.0), (3, None), (3, None), (None, 1.0), (8, 1.0)],
                                    "employee_id long, bonus_amount double")
    training = spark.createDataFrame([(4, "a"), (3, "A"), (3, "a")], "employee_id long, course_name string")
    history = spark.createDataFrame([(1, "J2"), (3, "J9"), (2, "J9"), (3, None)], "employee_id long, job_id string")

    def load(run):
        counts = load_warehouse(employees, departments, jobs, bonuses, training, history,
                                prefix="tested_", folder=str(tmp_path / run)).collect()
        tables = {name + kind: sorted(map(tuple, spark.table(f"tested_{name}{kind}").collect()), key=str)
                  for name in LOADED for kind in ("", "_quarantine")}
        return {tuple(r) for r in counts}, tables

    counts, tables = load("first")
    assert counts == {("employees", 6, 1, 2, 3), ("bonuses", 7, 2, 3, 2), ("training_scores", 3, 0, 1, 2),
                      ("job_history", 4, 0, 2, 2)}
    assert tables["employees"] == [(1, 10, "J1"), (3, None, None), (None, 10, "J1")]
    assert tables["employees_quarantine"] == [(2, 99, "J1", "unknown_department"), (4, 10, "j1", "unknown_job")]
    assert tables["bonuses_quarantine"] == [(2, 5.0, "unknown_employee"), (8, 1.0, "unknown_employee"),
                                            (None, 1.0, "null_employee")]
    assert tables["job_history_quarantine"] == [(2, "J9", "unknown_employee"), (3, "J9", "unknown_job")]
    assert load("second") == (counts, tables)
