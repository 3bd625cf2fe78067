"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import math
from collections import Counter

import duckdb

VIEWS = ["offer_days", "offer_day_updates", "incumbent_plan"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def as_multiset(records):
    return Counter(tuple(norm(x) for x in r) for r in records)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM '{tables_dir}/{v}.parquet'")
    return con


def assert_same(df, con, sql):
    got = as_multiset(df.collect())
    res = con.execute(sql)
    want = as_multiset(res.fetchall())
    assert [c.lower() for c in df.columns] == [d[0].lower() for d in res.description]
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
