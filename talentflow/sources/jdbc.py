"""Relational database source and sink.

Reads can be split into parallel slices over a numeric column; the slice
bounds only shape the split, so rows outside them are still read.
Credentials come from the caller's ``properties``; nothing is stored here.

The sink replaces a table.  Nested columns (lists, structs, maps) have no
JDBC type, so they are written as JSON text; every column type is checked
before the write starts, because an overwrite drops the old table first and
a type error after that point would leave no table at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentflow.sources.workspace import checkpoint_root

_WRITABLE = (T.StringType, T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType,
             T.FloatType, T.DoubleType, T.DecimalType, T.DateType, T.TimestampType, T.BinaryType)
_NESTED = (T.ArrayType, T.StructType, T.MapType)


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int | None = None,
               fetch_size: int | None = None) -> DataFrame:
    """Read a whole table, optionally in ``num_partitions`` parallel slices over ``partition_column``.

    When slicing without bounds, the column's minimum and maximum are
    fetched first; the aggregate is pushed down to the database, so one
    row comes back.
    """
    props = dict(properties or {})
    if fetch_size:
        props["fetchsize"] = str(fetch_size)
    if partition_column is None or not num_partitions or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = (spark.read.jdbc(url, table, properties={**props, "pushDownAggregate": "true"})
                  .agg(F.min(partition_column), F.max(partition_column)).first())
        if bounds is None or bounds[0] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound = int(bounds[0]) if lower_bound is None else lower_bound
        upper_bound = int(bounds[1]) + 1 if upper_bound is None else upper_bound
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions,
                           properties=props)


def read_dimension(spark: SparkSession, url: str, table: str = "departments",
                   properties: dict | None = None) -> DataFrame:
    """Read one organisation table (departments, jobs, locations, countries or regions)."""
    allowed = ("departments", "jobs", "locations", "countries", "regions")
    if table not in allowed:
        raise ValueError(f"unknown organisation table {table!r}; expected one of {allowed}")
    return read_table(spark, url, table, properties)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Replace list, struct and map columns by JSON text (NULL fields kept as ``null``)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, _NESTED):
            cols.append(F.to_json(F.col(f.name), {"ignoreNullFields": "false"}).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def check_writable(df: DataFrame) -> None:
    """Raise TypeError naming every column whose type has no JDBC mapping."""
    bad = [f"{f.name}: {f.dataType.simpleString()}" for f in df.schema.fields
           if not isinstance(f.dataType, _WRITABLE)]
    if bad:
        raise TypeError(f"columns without a JDBC type: {bad}")


def write_table_overwrite(df: DataFrame, url: str, table: str, properties: dict | None = None,
                          batch_size: int | None = None, num_partitions: int | None = None,
                          truncate: bool = False) -> None:
    """Replace ``table`` with ``df``; nested columns become JSON text.

    Types are checked and the rows computed and stored before the old table
    is dropped, so a result that cannot be computed leaves it as it was.  The
    replacement itself is not atomic: a failure while rows are inserted
    leaves a partial table and raises.
    """
    out = nested_as_json(df)
    check_writable(out)
    props = dict(properties or {})
    if batch_size:
        props["batchsize"] = str(batch_size)
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    if truncate:
        props["truncate"] = "true"
    checkpoint_root(df.sparkSession)
    out.checkpoint().write.jdbc(url, table, mode="overwrite", properties=props)
