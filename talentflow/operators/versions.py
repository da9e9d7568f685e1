"""Every version of each employee record, kept as extracts of the employee master arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from talentflow.sources.workspace import checkpoint_root

KEY = "employee_id"


def read_versions(spark: SparkSession, path: str, record: StructType) -> DataFrame:
    """The history table at ``path``: the record's columns, ``valid_from`` and ``valid_to``; empty at first."""
    schema = StructType(list(record.fields)).add("valid_from", DateType()).add("valid_to", DateType())
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def apply_extract(extract: DataFrame, day: dt.date, path: str) -> None:
    """Merge the extract of ``day`` into the history table at ``path``.

    A record that is new or differs in any value starts a version on
    ``day``; the version before it, or that of a record now missing, ends
    there.  Applying an extract again changes nothing.  Rows that repeat an
    employee count once, with the smallest values; rows without one are left out.

    The table is partitioned by ``valid_to``.  Versions that ended on earlier
    days are neither read nor written: only the partition of open versions
    and that of ``day`` are replaced, ended versions first, so a run that was
    interrupted can be repeated.  Extracts must arrive in order: a record
    that changed on ``day`` or later already raises an error, and so does an
    empty extract, which would end every record.
    """
    spark, columns = extract.sparkSession, extract.columns
    values = F.struct(*[c for c in columns if c != KEY])
    table = read_versions(spark, path, extract.schema)
    new = extract.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(values).alias("new"))
    old = table.where("valid_to is null").select(KEY, values.alias("old"), "valid_from")
    checkpoint_root(spark)
    # A missing side is a null struct, which differs from one of nulls.
    both = old.join(new, KEY, "full").withColumn("same", F.col("old").eqNullSafe(F.col("new"))).checkpoint()
    found = both.agg(F.count("new"), F.count_if(~F.col("same")),
                     F.count_if(~F.col("same") & (F.col("valid_from") >= F.lit(day)))).first()
    if not found[0]:
        raise ValueError("an empty extract would end every record")
    if not found[1]:
        return
    if found[2] or not table.where(F.col("valid_to") > F.lit(day)).isEmpty():
        raise ValueError(f"records have changed on or after {day} already")

    def versions(rows: DataFrame, side: str, start, end) -> DataFrame:
        return rows.select(*[F.col(c) if c == KEY else F.col(f"{side}.{c}").alias(c) for c in columns],
                           start.alias("valid_from"), end.cast("date").alias("valid_to"))

    today, never = F.lit(day), F.lit(None)
    ended = versions(both.where("not same and old is not null"), "old", F.col("valid_from"), today)
    ended = ended.union(table.where(F.col("valid_to") == today)).dropDuplicates([KEY, "valid_from"])
    current = versions(both.where("same"), "old", F.col("valid_from"), never).union(
        versions(both.where("not same and new is not null"), "new", today, never))
    for part in (ended.checkpoint(), current):
        (part.write.partitionBy("valid_to").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(path))
