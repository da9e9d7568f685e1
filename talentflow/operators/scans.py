"""Per-key running aggregates that stay balanced when one key holds a large share of rows.

``Window.partitionBy(key)`` hands every row of a key to one task.  Here the
rows are range-partitioned on (key, order columns) instead, so a hot key is
spread over many tasks in order:

1. sort into range partitions and checkpoint, which pins each row's
   partition (also across task retries);
2. compute each running value inside its (partition, key) slice with an
   ordinary window — slices are at most one range partition large;
3. a key that continues from earlier partitions receives a carry: the
   aggregate of its rows there.  Only the first key of a partition can
   continue, so carries come from a table with one row per partition,
   built with small windows over that table and broadcast back.

Supported aggregates are ``sum`` and ``count`` (NULLs skipped) and ``max``.
The frame is either ``"peers"`` (all earlier rows plus rows equal on the
key and every order column, like a RANGE frame) or ``"before"`` (strictly
earlier rows, like ``rowsBetween(unboundedPreceding, -1)``; then the order
columns must give a total order within a key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentflow.sources.workspace import checkpoint_root

_COMBINE = {"sum": F.sum, "count": F.sum, "max": F.max}
_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max}


def keyed_running(df: DataFrame, key: str, order_cols, aggs, frame: str = "peers") -> DataFrame:
    """Append running aggregates per ``key`` in ``order_cols`` order.

    ``aggs`` maps an output column to ``(how, input column)`` with ``how``
    in ``sum``, ``count`` or ``max``.  A running sum over no non-NULL value
    is NULL; a count is 0.
    """
    if frame not in ("peers", "before"):
        raise ValueError(f"unknown frame {frame!r}")
    order_cols = list(order_cols)
    checkpoint_root(df.sparkSession)
    pinned = (df.repartitionByRange(key, *order_cols)
              .sortWithinPartitions(key, *order_cols)
              .withColumn("_kr_part", F.spark_partition_id())
              .checkpoint(eager=True))

    slice_w = Window.partitionBy("_kr_part", key).orderBy(*order_cols)
    slice_w = (slice_w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if frame == "peers"
               else slice_w.rowsBetween(Window.unboundedPreceding, -1))
    local = pinned
    for out, (how, col) in aggs.items():
        local = local.withColumn(f"_kr_l_{out}", _LOCAL[how](col).over(slice_w))

    # One row per partition: its first and last key.
    bounds = pinned.groupBy("_kr_part").agg(F.min(key).alias("_kr_first"), F.max(key).alias("_kr_last"))
    # Aggregates of each partition's last key, also one row per partition.
    tails = (pinned.join(F.broadcast(bounds), "_kr_part")
             .where(F.col(key) == F.col("_kr_last"))
             .groupBy("_kr_part")
             .agg(*[_LOCAL[how](col).alias(f"_kr_t_{out}") for out, (how, col) in aggs.items()]))
    parts = bounds.join(tails, "_kr_part", "left")
    # A key's partitions are contiguous: accumulate tails per last key in partition order,
    # and hand each partition the accumulation of the partition just before it when that
    # partition ended with the same key this one starts with.
    run = (Window.partitionBy("_kr_last").orderBy("_kr_part")
           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for out, (how, _) in aggs.items():
        parts = parts.withColumn(f"_kr_c_{out}", _COMBINE[how](f"_kr_t_{out}").over(run))
    prev = Window.orderBy("_kr_part")
    continues = F.lag("_kr_last").over(prev) == F.col("_kr_first")
    carries = (parts.select("_kr_part", F.col("_kr_first").alias(key), continues.alias("_kr_cont"),
                            *[F.lag(f"_kr_c_{out}").over(prev).alias(f"_kr_c_{out}")
                              for out in aggs])
               .where(F.col("_kr_cont"))
               .drop("_kr_cont"))

    joined = local.join(F.broadcast(carries), ["_kr_part", key], "left")
    result = joined
    for out, (how, _) in aggs.items():
        l, c = F.col(f"_kr_l_{out}"), F.col(f"_kr_c_{out}")
        if how == "max":
            value = F.greatest(l, c)
        elif how == "count":
            value = F.coalesce(l, F.lit(0)) + F.coalesce(c, F.lit(0))
        else:
            value = F.when(l.isNull() & c.isNull(), F.lit(None)).otherwise(
                F.coalesce(l, F.lit(0)) + F.coalesce(c, F.lit(0)))
        result = result.withColumn(out, value)
    helper = [c for c in result.columns if c.startswith("_kr_")]
    return result.drop(*helper)
