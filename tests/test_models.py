"""Model queries judged on held-out or stated quality bars."""

import os

from pyspark.sql import functions as F

from talentflow.operators import models
from talentflow.sources.tables import Warehouse
from tests.conftest import data_root


def test_salary_model_quality_bar(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.01"))
    scores, _ = models.salary_model(w.employees)
    joined = scores.join(w.employees, "employee_id")
    assert scores.count() == w.employees.count()
    assert joined.where(F.col("job_id").isNotNull() & F.col("predicted_salary").isNull()).count() == 0
    err = (joined.where(F.col("salary").isNotNull() & F.col("job_id").isNotNull())
           .select(F.median(F.abs(F.col("predicted_salary") - F.col("salary")) / F.col("salary")))
           .first()[0])
    assert err <= 0.20


def test_attrition_model_ranks_held_out_leavers_first(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.1"))
    scores, _, auc = models.attrition_model(w.employees, w.bonuses, w.training_scores, w.job_history,
                                            as_of="2026-12-31")
    assert auc > 0.7
    row = scores.agg(F.min("leave_probability"), F.max("leave_probability"), F.count("*"),
                     F.countDistinct("employee_id"), F.min("risk_decile"), F.max("risk_decile")).first()
    assert 0.0 <= row[0] <= row[1] <= 1.0 and row[2] == row[3]
    assert (row[4], row[5]) == (1, 10)
    assert scores.join(models.leave_dates(w.job_history), "employee_id").where("left_on <= '2026-12-31'").count() == 0


def test_attrition_features_ignore_later_rows(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    day = "2024-06-30"

    def features(bonuses, training, history):
        rows = models.attrition_features(w.employees, bonuses, training, history, day).collect()
        return sorted((r.employee_id, [round(x, 6) for x in r[1:]]) for r in rows)

    later_end = F.when(F.col("end_date") > day, F.lit(None)).otherwise(F.col("end_date"))
    full = features(w.bonuses, w.training_scores, w.job_history)
    cut = features(w.bonuses.where(F.col("bonus_date") <= day), w.training_scores.where(F.col("training_date") <= day),
                   w.job_history.where(F.col("start_date") <= day).withColumn("end_date", F.when(
                       F.col("end_date").rlike("^[0-9]{4}-"), later_end).otherwise(F.col("end_date"))))
    assert full and full == cut


def test_segments_cover_every_employee(spark):
    w = Warehouse(spark, os.path.join(data_root(), "sf0.001"))
    segs, _ = models.employee_segments(w.employees, w.bonuses, w.training_scores, w.job_history, k=4)
    rows = segs.collect()
    assert len(rows) == w.employees.count()
    assert len({r.employee_id for r in rows}) == len(rows)
    assert {r.segment for r in rows} == {0, 1, 2, 3}
    again, _ = models.employee_segments(w.employees, w.bonuses, w.training_scores, w.job_history, k=4)
    assert sorted((r.employee_id, r.segment) for r in again.collect()) == \
        sorted((r.employee_id, r.segment) for r in rows)
