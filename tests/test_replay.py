"""The replayed daily schedule equals running the incremental load once per landing day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from snapdeck.plans import load as L
from snapdeck.plans import replay as R
from snapdeck.sources.tables import read_fact, read_log
from tests.builders import competitions, manifest, raw, snapshot


def _history(spark):
    comps = competitions(spark, (("aa", 3), ("bb", 2)))
    good = lambda code, d, teams: snapshot(f"raw_standings_{code}_202605{d:02d}", teams=teams)
    rows = []
    rows += good("aa", 1, ("A", "B", "C")) + good("aa", 2, ("A", "B", "C"))
    rows += good("aa", 3, ("A", "B"))                      # fails: a team is missing
    rows += good("aa", 4, ("A", "B", "C")) + good("aa", 6, ("A", "B", "C"))
    rows += good("bb", 1, ("X", "Y")) + good("bb", 2, ("X", "Y")) + good("bb", 4, ("X", "Y"))
    rows += good("bb", 7, ("X", "Y"))
    rows += good("bb", 5, ("X", "X"))                      # fails: a team repeats
    rows += [("raw_standings_bb_20260502_backup",) + r[1:] for r in good("bb", 2, ("X", "Y"))]
    landings = [
        ("raw_standings_aa_20260501", "2026-05-01 07:00:00"),
        ("raw_standings_bb_20260501", "2026-05-01 09:00:00"),
        ("raw_standings_aa_20260502", "2026-05-02 07:00:00"),
        ("raw_standings_bb_20260502", "2026-05-04 07:00:00"),  # lands two days late
        ("raw_standings_bb_20260502_backup", "2026-05-04 08:00:00"),
        ("raw_standings_aa_20260503", "2026-05-03 07:00:00"),
        ("raw_standings_aa_20260503", "2026-05-05 07:00:00"),  # lands again
        ("raw_standings_aa_20260504", "2026-05-04 07:00:00"),
        ("raw_standings_bb_20260504", "2026-05-05 07:00:00"),
        ("raw_standings_bb_20260505", "2026-05-06 07:00:00"),
        ("raw_standings_aa_20260506", "2026-05-06 08:00:00"),
        ("raw_standings_aa_20260507", "2026-05-07 07:00:00"),  # empty snapshot: fails
        ("raw_standings_bb_20260507", "2026-05-07 08:00:00"),
        ("raw_standings_aa_20260501", "2026-05-08 07:00:00"),  # only lands again, yet a run day
    ]
    return manifest(spark, landings), raw(spark, rows), comps


def _loop(spark, scratch, m, r, comps):
    log_path, fact_path = os.path.join(scratch, "log"), os.path.join(scratch, "fact")
    days = [x[0] for x in m.select(F.to_date("landed_at")).distinct().orderBy(1).collect()]
    day = days[0]
    while day <= days[-1]:
        landed = m.filter(F.to_date("landed_at") <= F.lit(day))
        run_at = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(6, 0))
        try:
            L.load_incremental(spark, landed, r, comps, log_path, fact_path, run_at)
        except L.GateClosed:
            pass
        day += dt.timedelta(days=1)
    return read_fact(spark, fact_path), read_log(spark, log_path)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_closed_form_equals_daily_runs(spark, scratch):
    m, r, comps = _history(spark)
    fact, log = _loop(spark, scratch, m, r, comps)
    assert _rows(R.replay_daily_loads(m, r, comps)) == _rows(fact)
    assert _rows(R.replay_log(m, r, comps)) == _rows(log)


def test_each_date_loaded_once(spark):
    m, r, comps = _history(spark)
    out = R.replay_daily_loads(m, r, comps)
    per_name = out.groupBy("snapshot_name").agg(F.count_distinct("ingested_at").alias("n"))
    assert per_name.filter("n > 1").count() == 0
