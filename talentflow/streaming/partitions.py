"""Parquet tables kept up to date by replacing the partitions that a batch touches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.sources.workspace import checkpoint_root

BUCKETS = 64


def employee_bucket() -> Column:
    """A partition column for tables whose only key is the employee."""
    return F.pmod(F.xxhash64("employee_id"), F.lit(BUCKETS)).cast("int").alias("employee_bucket")


def merge_rows(batch: DataFrame, target: str, keys: list[str], partition: str) -> None:
    """Replace all rows of the table at ``target`` that share their ``keys`` with a row of ``batch``.

    Rows with equal keys must lie in the same ``partition``.  Partitions
    without any row of the batch are not read or written.  Merging a batch
    again gives the same table.
    """
    checkpoint_root(batch.sparkSession)
    batch = batch.checkpoint()
    if batch.isEmpty():
        return
    merged = batch
    try:
        table = batch.sparkSession.read.schema(batch.schema).parquet(target)
    except AnalysisException:
        table = None  # the first batch
    if table is not None:
        touched = [row[0] for row in batch.select(partition).distinct().collect()]  # a few months or buckets
        kept = table.where(F.col(partition).isin(touched)).join(batch.select(*keys).distinct(), keys, "left_anti")
        # Stored first, as its files are about to be replaced.
        merged = batch.unionByName(kept).checkpoint()
    (merged.repartition(partition).write.partitionBy(partition).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(target))
