"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("signal_log", "weekly_signal_doc", "week_header", "week_time_dtl", "week_day_dtl", "price_ticks", "events")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_df(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck(folder: str, tables=TABLES, frames=None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, pdf in (frames or {}).items():
        con.register(name, pdf)
    return con


def rows_of_sql(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def _without_floats(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def _tolerant_equal(got: Counter, exp: Counter) -> bool:
    if sum(got.values()) != sum(exp.values()):
        return False
    buckets = {}
    for row, n in exp.items():
        buckets.setdefault(_without_floats(row), []).extend([row] * n)
    for row, n in got.items():
        cands = buckets.get(_without_floats(row), [])
        for _ in range(n):
            for i, c in enumerate(cands):
                if _close(row, c):
                    cands.pop(i)
                    break
            else:
                return False
    return True


def assert_same_rows(df, con, sql, columns=None):
    got = rows_of_df(df)
    exp = rows_of_sql(con, sql)
    if columns is not None:
        assert list(df.columns) == list(columns)
    if got != exp and not _tolerant_equal(got, exp):
        missing = list((exp - got).items())[:5]
        extra = list((got - exp).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(got.values())} got vs {sum(exp.values())} expected;\n"
            f"missing {missing}\nextra {extra}"
        )
