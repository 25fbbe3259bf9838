"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__), str(v)) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(spark_df, folder: str, sql: str):
    """Same column names, same rows (order-insensitive, NULL-aware)."""
    cols, expected = duckdb_rows(folder, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
