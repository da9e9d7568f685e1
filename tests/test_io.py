"""CSV and JDBC round trips, strict-reader failures and the overwrite sink.

JDBC tests use an embedded Derby database inside the test's temporary folder
(in-process, no server).
"""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from talentflow.operators.history import job_switches
from talentflow.sources import jdbc
from talentflow.sources.tables import read_table
from tests.conftest import data_root

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def _same_multiset(a, b):
    assert a.schema.simpleString() == b.schema.simpleString(), (a.schema, b.schema)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_text(path, text):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write(text)


def _derby(tmp_path):
    return f"jdbc:derby:{tmp_path}/db;create=true"


def test_jdbc_sliced_read_returns_every_row(spark, tmp_path):
    url = _derby(tmp_path)
    src = read_table(spark, os.path.join(data_root(), "odd"), "employees")
    src.write.jdbc(url, "employees", mode="overwrite", properties=DERBY)
    lo = src.agg(F.min("employee_id")).first()[0]
    for slices, bounds in [(1, (None, None)), (4, (None, None)), (3, (lo + 10, lo + 20))]:
        got = jdbc.read_table(spark, url, "employees", DERBY, "employee_id", bounds[0], bounds[1],
                              slices, fetch_size=100)
        _same_multiset(got, src)


def test_dimension_reader_rejects_other_tables(spark, tmp_path):
    with pytest.raises(ValueError):
        jdbc.read_dimension(spark, _derby(tmp_path), "employees", DERBY)


def test_sink_replaces_table_and_writes_json(spark, tmp_path):
    url = _derby(tmp_path)
    h = read_table(spark, os.path.join(data_root(), "sf0.001"), "job_history")
    result = job_switches(h)
    jdbc.write_table_overwrite(result, url, "job_switches", DERBY)
    jdbc.write_table_overwrite(result, url, "job_switches", DERBY)
    back = jdbc.read_table(spark, url, "job_switches", DERBY)
    assert back.count() == result.count()
    expected = {r.employee_id: [[s.old_job_id, s.new_job_id, s.switch_date.isoformat()]
                                for s in r.switch_history] for r in result.collect()}
    for r in back.collect():
        parsed = json.loads(r.switch_history)
        assert [[d["old_job_id"], d["new_job_id"], d["switch_date"]] for d in parsed] == \
            expected[r.employee_id]


def test_sink_checks_types_before_dropping(spark, tmp_path):
    url = _derby(tmp_path)
    good = spark.createDataFrame([(1, "a")], "id long, v string")
    jdbc.write_table_overwrite(good, url, "t", DERBY)
    bad = good.select("id", F.make_dt_interval(F.lit(1)).alias("v"))
    with pytest.raises(TypeError):
        jdbc.write_table_overwrite(bad, url, "t", DERBY)
    assert jdbc.read_table(spark, url, "t", DERBY).count() == 1


def test_command_line_writes_analysis(spark, tmp_path):
    from talentflow.plans import cli
    out = str(tmp_path / "out")
    cli.main(["top_performers", os.path.join(data_root(), "sf0.001"), out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        cli.main(["top_performers", os.path.join(data_root(), "sf0.001"), out])


def test_command_line_skew_safe_flag(spark, tmp_path):
    from talentflow.plans import cli
    root = os.path.join(data_root(), "sf0.001")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    cli.main(["job_switches", root, a])
    cli.main(["job_switches", root, b, "--skew-safe"])
    _same_multiset(spark.read.parquet(a), spark.read.parquet(b))
