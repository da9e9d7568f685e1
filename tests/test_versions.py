"""Versions of employee records, on made-up extracts."""

import datetime as dt

import pytest

from talentflow.operators.versions import apply_extract, read_versions

JAN, FEB, MAR, APR = (dt.date(2026, month, 1) for month in (1, 2, 3, 4))


def test_versions_follow_changes_absence_and_return(spark, tmp_path):
    path = str(tmp_path / "history")

    def extract(*rows):
        return spark.createDataFrame(rows, "employee_id long, job_id string, salary double")

    def versions():
        return sorted(map(tuple, read_versions(spark, path, extract((1, "", 0.0)).schema).collect()), key=str)

    apply_extract(extract((1, "A", 1.0), (2, "A", None), (3, "C", 3.0), (None, "X", 0.0)), JAN, path)
    apply_extract(extract((1, "A", 1.0), (2, "A", 2.0), (2, "A", 2.0), (4, None, None)), FEB, path)
    third = extract((1, "a", 1.0), (2, "A", 2.0), (3, "C", 3.0), (4, None, None))
    apply_extract(third, MAR, path)
    expected = sorted([(1, "A", 1.0, JAN, MAR), (1, "a", 1.0, MAR, None), (2, "A", None, JAN, FEB), (2, "A", 2.0, FEB, None),
                       (3, "C", 3.0, JAN, FEB), (3, "C", 3.0, MAR, None), (4, None, None, FEB, None)], key=str)
    assert versions() == expected
    apply_extract(third, MAR, path)
    apply_extract(third, APR, path)
    assert versions() == expected
    for day, rows in ((FEB, extract((1, "B", 1.0))), (MAR, extract((1, "B", 1.0))), (APR, extract().where("false"))):
        with pytest.raises(ValueError):
            apply_extract(rows, day, path)
    assert versions() == expected


def test_an_interrupted_run_can_be_repeated(spark, tmp_path):
    path = str(tmp_path / "history")
    old, new = (spark.createDataFrame(rows, "employee_id long, salary double")
                for rows in ([(1, 1.0), (2, 1.0), (3, 1.0)], [(1, 2.0), (2, 1.0)]))
    apply_extract(old, JAN, path)
    # Only the ended versions were written when the run stopped.
    ended = spark.createDataFrame([(1, 1.0, JAN, FEB), (3, 1.0, JAN, FEB)],
                                  "employee_id long, salary double, valid_from date, valid_to date")
    ended.write.partitionBy("valid_to").mode("append").parquet(path)
    apply_extract(new, FEB, path)
    assert sorted(map(tuple, read_versions(spark, path, old.schema).collect()), key=str) == sorted(
        [(1, 1.0, JAN, FEB), (1, 2.0, FEB, None), (2, 1.0, JAN, None), (3, 1.0, JAN, FEB)], key=str)
