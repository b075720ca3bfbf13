"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["trigger_events", "problems", "triggers", "host_items", "hosts", "maintenances",
          "work_orders", "user_groups", "access_users", "landed_messages", "landed_files",
          "search_requests", "dashboards", "dashboard_users", "actions", "admin_requests"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(spark_df, sql: str, base_dir: str, limit: int = 5) -> list[str]:
    """Return human-readable differences between the Spark rows and the SQL rows."""
    cols = spark_df.columns
    con = duck(base_dir)
    rel = con.sql(sql)
    sql_cols = rel.columns
    order = [sql_cols.index(c) for c in cols]
    sql_rows = [tuple(r[i] for i in order) for r in rel.fetchall()]
    got, want = _rows(spark_df.collect()), _rows(sql_rows)
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    gs, ws = set(got), set(want)
    for r in sorted(gs - ws, key=repr)[:limit]:
        problems.append(f"only spark: {r}")
    for r in sorted(ws - gs, key=repr)[:limit]:
        problems.append(f"only sql:   {r}")
    return problems
