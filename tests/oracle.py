"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("regions", "countries", "locations", "departments", "jobs", "employees", "bonuses",
          "training_scores", "job_history")


# Spark type names of the SQL result types that have a one-to-one counterpart.
SCALAR_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double",
                "DATE": "date", "BOOLEAN": "boolean", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def duck(root: str, sql: str, with_types: bool = False):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(r) for r in cur.fetchall()]
    if with_types:
        return cols, rows, [str(d[1]) for d in cur.description]
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def spark_rows(df):
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def _sortable(x):
    if isinstance(x, float):
        return round(x, 6)
    if isinstance(x, tuple):
        return repr(tuple(_sortable(y) for y in x))
    return x


def _key(row):
    return tuple((x is None, str(type(x)), _sortable(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, root: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows, d_types = duck(root, sql, with_types=True)
    d_rows = [tuple(_norm(x) for x in r) for r in d_rows]
    assert s_cols == d_cols, (s_cols, d_cols)
    for (name, s_type), d_type in zip(df.dtypes, d_types):
        if d_type in SCALAR_TYPES:
            assert s_type == SCALAR_TYPES[d_type], (name, s_type, d_type)
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert _close(a, b), (a, b)
