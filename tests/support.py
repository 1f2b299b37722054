"""Helpers shared by the tests: DuckDB over the parquet tables and multiset comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["departments", "employees", "domain_names", "page_views", "app_runs", "listener_messages", "plan_files"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same_rows(spark_df, con, sql):
    got = rows(spark_df.collect())
    want = rows(con.execute(sql).fetchall())
    missing = list((want - got).elements())[:5]
    extra = list((got - want).elements())[:5]
    assert not missing and not extra, f"missing={missing} extra={extra}"
