"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb

SQL_DIR = os.path.join(os.path.dirname(__file__), "..", "tidemark", "plans", "sql")


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def sql_names() -> list[str]:
    return sorted(os.path.splitext(os.path.basename(p))[0] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", int(round(v.timestamp() * 1_000_000)))
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, con, sql: str):
    names, expected = duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in names], (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(extra)[:3]}")
