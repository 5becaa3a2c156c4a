"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("competitions", "standings_payloads", "raw_standings", "snapshot_manifest",
          "validation_log", "standings_fact", "team_codes", "logo_assets")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source table below ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9) + 0.0)
    if isinstance(v, bool):
        return (3, v)
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalise(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when both give the same rows (order ignored), else a short description."""
    rel = con.execute(sql)
    d_cols = [c[0] for c in rel.description]
    d_rows = rel.fetchall()
    s_cols = spark_df.columns
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    s = normalise(spark_rows(spark_df))
    d = normalise(d_rows)
    if s == d:
        return None
    only_s = [r for r in s if r not in d][:3]
    only_d = [r for r in d if r not in s][:3]
    return f"rows differ: spark {len(s)} vs sql {len(d)}; spark only {only_s}; sql only {only_d}"
