"""Catalog tables whose contents are replaced in one step."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, name: str, path: str) -> None:
    """Write ``df`` to the new folder ``path`` and make it the contents of the catalog table ``name``.

    The table keeps its old rows until all new ones are written, so a failed
    write changes nothing.  The folder with the old rows is left in place.
    """
    spark = df.sparkSession
    df.write.parquet(path)
    if spark.catalog.tableExists(name):
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source="parquet")
