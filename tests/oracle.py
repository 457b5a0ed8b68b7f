"""Run the SQL statement of a result in DuckDB over the landed tables and compare with Spark."""

import datetime as dt
import math
import os

import duckdb

TABLES = ["watchlist", "daily_bars", "vendor_download", "minute_bars", "price_updates",
          "macro_closes", "feed_documents", "news_articles", "scorer_output"]


def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(root, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _py(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_py(x) for x in v)
    if isinstance(v, dict):
        return tuple(_py(x) for x in v.values())
    if isinstance(v, list):
        return tuple(_py(x) for x in v)
    return v


def sql_rows(root, sql, columns):
    con = duck(root)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_py(r[i]) for i in idx) for r in rel.fetchall()]


def spark_rows(df, columns):
    return [tuple(_py(v) for v in r) for r in df.select(*columns).collect()]


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return (1, "NaN" if math.isnan(v) else round(v, 3))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (0, repr(v))
    return tuple(k(v) for v in row)


def close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same(df, root, sql, columns=None, rel=1e-9):
    columns = columns or df.columns
    got = sorted(spark_rows(df, columns), key=_sort_key)
    want = sorted(sql_rows(root, sql, columns), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert close(a, b, rel), (a, b)
