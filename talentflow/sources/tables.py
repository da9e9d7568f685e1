"""Parquet warehouse access.

The warehouse keeps one Parquet dataset per table under a root folder
(``<root>/<table>.parquet``).  Scans are lazy, so Catalyst prunes columns and
pushes filters into each read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily scan one warehouse table."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Warehouse:
    """Attribute access to the tables under one root: ``Warehouse(spark, root).employees``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
