"""Streaming jobs stopped and restarted between file drops equal their batch results."""

import datetime as dt

import pyarrow.parquet as pq

from talentflow.operators.performance import top_performers
from talentflow.operators.quality import TRAINING_COLUMNS, training_quarantine
from talentflow.streaming.partitions import merge_rows

T0 = dt.datetime(2024, 1, 1)


def _ts(hours):
    return T0 + dt.timedelta(hours=hours)


BONUS_BATCHES = [
    [(1, 100.0, dt.date(2023, 12, 1), "Good", _ts(1)),
     (1, 100.0, dt.date(2023, 12, 1), "Good", _ts(1)),
     (None, 5.0, dt.date(2023, 11, 1), None, _ts(2))],
    [(1, 100.0, dt.date(2023, 12, 1), "Good", _ts(1)),
     (2, None, None, "Poor", _ts(3)),
     (2, -25.0, dt.date(2022, 1, 15), "Excellent", _ts(4))],
    [(2, -25.0, dt.date(2022, 1, 15), "Excellent", _ts(4)),
     (1, 50.0, dt.date(2023, 12, 20), " Good", _ts(5))],
]


def _drop(spark, landing, i, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{landing}/chunk={i}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_replaces_only_the_partitions_it_touches(spark, tmp_path):
    root = tmp_path / "table"

    def merge(*rows):
        batch = spark.createDataFrame(rows, "employee_id long, total long, month string")
        merge_rows(batch, str(root), ["employee_id", "month"], "month")
        return (sorted(map(tuple, spark.read.parquet(str(root)).collect())),
                {folder.name: {f.name for f in folder.glob("*.parquet")} for folder in root.glob("month=*")})

    rows, before = merge((1, 5, "a"), (2, 6, "a"), (1, 7, "b"))
    assert rows == [(1, 5, "a"), (1, 7, "b"), (2, 6, "a")]
    for _ in range(2):  # a replay gives the same table
        rows, after = merge((1, 9, "b"), (3, 1, "c"))
        assert rows == [(1, 5, "a"), (1, 9, "b"), (2, 6, "a"), (3, 1, "c")]
        assert after["month=a"] == before["month=a"] and after["month=b"] != before["month=b"]
    assert merge() == (rows, after)


def _rows_read(query):
    """Rows that the stream took from its sources; those read again for a second use count again."""
    return sum(progress["numInputRows"] for progress in query.recentProgress)
