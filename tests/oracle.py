"""Compare a job's rows with a reference SQL query run in DuckDB."""

from __future__ import annotations

import datetime

import duckdb

RAW_TABLES = ["accounts", "follow_edges", "posts", "seed_requests", "lookup_batches",
              "search_terms", "search_cursors", "user_queries"]


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def compare(df, con, sql: str) -> tuple[bool, str]:
    got = sorted(repr(tuple(_norm(x) for x in r)) for r in df.collect())
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    exp = sorted(repr(tuple(_norm(x) for x in r)) for r in rel.fetchall())
    if df.columns != cols:
        return False, f"columns {df.columns} != {cols}"
    if got != exp:
        a, b = set(got), set(exp)
        return False, f"{len(got)} vs {len(exp)} rows; job only {list(a - b)[:2]}; sql only {list(b - a)[:2]}"
    return True, ""
