"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import time
from collections import Counter

import duckdb

from quoteflow.schemas import INPUT_TABLES

os.environ["TZ"] = "UTC"
time.tzset()


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def _order(row):
    """Sort key that rounding noise in computed numbers can't upset."""
    return [str(v) for v in row if not isinstance(v, float)], [round(v, 4) for v in row if isinstance(v, float)]


def _close(a, b):
    number = lambda x, y: isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=2e-9)
    return all(x == y or number(x, y) for x, y in zip(a, b))


def diff(spark_df, folder: str, sql: str, limit: int = 5):
    """Rows only in Spark / only in DuckDB, as (counts, samples)."""
    cols = spark_df.columns
    left = [tuple(norm(x) for x in row) for row in spark_df.collect()]
    dcols, drows = duckdb_rows(folder, sql)
    assert dcols == cols, f"columns differ: {cols} vs {dcols}"
    right = [tuple(norm(x) for x in row) for row in drows]
    if len(left) == len(right) and all(map(_close, sorted(left, key=_order), sorted(right, key=_order))):
        return len(left), len(right), [], [], 0, 0
    ca, cb = Counter(left), Counter(right)
    only_a = list((ca - cb).elements())
    only_b = list((cb - ca).elements())
    return len(left), len(right), only_a[:limit], only_b[:limit], len(only_a), len(only_b)
