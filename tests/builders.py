"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt

from snapdeck import spec


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def competitions(spark, rows=(("lg", 3),)):
    """Competitions (code, expected teams), ids from 1, season 2026."""
    data = [(i + 1, code, f"League {code}", "bsb", 2026, n, day("2026-04-01"), day("2026-09-30"))
            for i, (code, n) in enumerate(rows)]
    return spark.createDataFrame(data, spec.COMPETITION_SCHEMA)


def snapshot(name: str, teams=("A", "B", "C"), wins=None, losses=None, season=2026,
             stamp: dt.datetime | None = None):
    """Raw rows of one snapshot: a clean day unless measures are given."""
    n = len(teams)
    wins = wins or [float(i + 1) for i in range(n)]
    losses = losses or [float(n - i) for i in range(n)]
    date = dt.datetime.strptime(name.rsplit("_", 1)[1], "%Y%m%d") if stamp is None else stamp
    rows = []
    for t, w, lo in zip(teams, wins, losses):
        pct = None if w is None or lo is None else round(w / (w + lo), 3)
        rows.append((name, t, w, lo, pct, date, season))
    return rows


def raw(spark, rows):
    return spark.createDataFrame(rows, spec.RAW_SCHEMA)


def manifest(spark, rows):
    return spark.createDataFrame([(n, ts(t)) for n, t in rows], spec.MANIFEST_SCHEMA)


def fact(spark, rows):
    return spark.createDataFrame(rows, spec.FACT_SCHEMA)


def log(spark, rows):
    return spark.createDataFrame(rows, spec.LOG_SCHEMA)
