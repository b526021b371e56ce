"""Compare a job's DataFrame with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "order_feed", "order_ledger", "order_fixes", "job_runs", "backfill_requests",
    "events", "orders", "lineitem", "customer", "supplier", "part", "nation", "region",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return canon(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    return v


def rows_of_spark(df):
    cols = df.columns
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(canon(x) for x in r) for r in rel.fetchall()]


def compare(spark_df, con, sql, ordered=False):
    s_cols, s_rows = rows_of_spark(spark_df)
    d_cols, d_rows = rows_of_duck(con, sql)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: spark {s_cols} sql {d_cols}")
        return problems
    if ordered:
        if s_rows != d_rows:
            problems.append("row order or values differ")
        return problems
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:3]
        only_d = list((cd - cs).elements())[:3]
        problems.append(
            f"rows differ: spark {len(s_rows)} sql {len(d_rows)}; spark-only {only_s}; sql-only {only_d}"
        )
    return problems
