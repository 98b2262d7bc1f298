"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import decimal
import math

import duckdb

from fleetspark.plans.oracle import duckdb_views


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return (1, float(f"{v:.5g}"))
    if v is None:
        return (0, 0)
    if isinstance(v, tuple):
        return (2, tuple(_key(x) for x in v))
    if isinstance(v, (dt.date, dt.datetime)):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def duck_rows(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    duckdb_views(con, data_dir)
    rel = con.sql(sql)
    cols = [c.lower() for c in rel.columns]
    return cols, rel.fetchall()


def assert_same_rows(df, sql, data_dir, rel=1e-6, abs_tol=1e-6, columns=None):
    cols, expected = duck_rows(sql, data_dir)
    columns = columns or cols
    assert set(columns) <= set(df.columns), (columns, df.columns)
    idx = [cols.index(c) for c in columns]
    got = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    exp = [tuple(_norm(r[i]) for i in idx) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=lambda r: tuple(_key(v) for v in r))
    exp.sort(key=lambda r: tuple(_key(v) for v in r))
    for g, e in zip(got, exp):
        assert all(_close(a, b, rel, abs_tol) for a, b in zip(g, e)), f"{g} != {e}"
