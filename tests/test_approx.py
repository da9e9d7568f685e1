"""Approximate and sampled queries stay inside their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from talentflow.functions.text import course_key
from talentflow.operators import bonuses as bon
from talentflow.operators import compensation as comp
from talentflow.sources.tables import read_table
from tests.conftest import data_root


def _root():
    return os.path.join(data_root(), "sf0.01")


def test_salary_quantiles_rank_error(spark):
    e = read_table(spark, _root(), "employees")
    got = {r.job_id: r for r in comp.salary_quantiles_approx(e).collect()}
    groups = {}
    for r in e.where(F.col("salary").isNotNull()).select("job_id", "salary").collect():
        groups.setdefault(r.job_id, []).append(r.salary)
    assert set(got) == set(groups)
    for job, values in groups.items():
        n = len(values)
        assert got[job].n == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = got[job][col]
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * n
            assert sum(x <= v for x in values) >= (q - 0.01) * n


def test_audit_sample_rates_and_determinism(spark):
    b = read_table(spark, _root(), "bonuses")
    s1 = bon.bonus_audit_sample(b, seed=7)
    s2 = bon.bonus_audit_sample(b, seed=7)
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        other_splits = bon.bonus_audit_sample(read_table(spark, _root(), "bonuses"), seed=7)
        assert sorted(map(repr, other_splits.collect())) == sorted(map(repr, s1.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    assert s1.exceptAll(b).count() == 0
    big = F.col("bonus_amount") >= 20000
    for cond, rate in [(big, 0.1), (~big | F.col("bonus_amount").isNull(), 0.01)]:
        n = b.where(cond).count()
        k = s1.where(cond).count()
        assert abs(k - rate * n) <= 4 * math.sqrt(n * rate * (1 - rate)) + 1


def test_audit_sample_does_not_depend_on_how_rows_are_stored(spark, sf001, tmp_path):
    rows = read_table(spark, sf001, "bonuses")
    rows.repartition(7).write.parquet(str(tmp_path / "copy"))
    first, again = (sorted(map(str, bon.bonus_audit_sample(df, seed=5).collect()))
                    for df in (rows, spark.read.parquet(str(tmp_path / "copy"))))
    assert first == again and first != sorted(map(str, bon.bonus_audit_sample(rows, seed=6).collect()))
