"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in df.collect()]


def rows_of_sql(con, sql, digits=6):
    return [tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, digits=6, ordered=False):
    got = rows_of_spark(df, digits)
    want = rows_of_sql(con, sql, digits)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}"
