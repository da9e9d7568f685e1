"""Skew-safe keyed running aggregates against plain per-key windows on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from talentflow.operators.scans import keyed_running

# Keys are skewed towards 0 so one key spans several range partitions.
ROWS = st.lists(st.tuples(st.sampled_from([0, 0, 0, 0, 1, 2]), st.integers(0, 5),
                          st.one_of(st.none(), st.integers(-3, 9).map(float))),
                min_size=0, max_size=60)
SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(k, t, i, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k long, t long, i long, v double")


def test_hot_key_spans_partitions(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.createDataFrame([(0, t, t, 1.0) for t in range(40)] + [(1, 0, 99, 5.0)],
                                   "k long, t long, i long, v double")
        got = {r.i: r.s for r in keyed_running(df, "k", ["t"], {"s": ("sum", "v")}).collect()}
        assert got == {**{t: float(t + 1) for t in range(40)}, 99: 5.0}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_peers_frame_matches_window(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    # Keep every range partition, so keys really span several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _frame(spark, rows)
        got = keyed_running(df, "k", ["t"], {"s": ("sum", "v"), "n": ("count", "v"),
                                              "m": ("max", "v")}, frame="peers")
        w = Window.partitionBy("k").orderBy("t").rangeBetween(Window.unboundedPreceding, 0)
        want = df.select("*", F.sum("v").over(w).alias("s"), F.count("v").over(w).alias("n"),
                         F.max("v").over(w).alias("m"))
        assert _collect(got, ["i", "s", "n", "m"]) == _collect(want, ["i", "s", "n", "m"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 6))
def test_before_frame_matches_window(spark, rows, parts):
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    # Keep every range partition, so keys really span several of them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = _frame(spark, rows)
        got = keyed_running(df, "k", ["t", "i"], {"m": ("max", "v"), "n": ("count", "v")},
                            frame="before")
        w = Window.partitionBy("k").orderBy("t", "i").rowsBetween(Window.unboundedPreceding, -1)
        want = df.select("*", F.max("v").over(w).alias("m"), F.count("v").over(w).alias("n"))
        assert _collect(got, ["i", "m", "n"]) == _collect(want, ["i", "m", "n"])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
