"""Repair of torn fact dates: rows replaced in one write, other rows untouched."""

from __future__ import annotations

import os

from snapdeck.plans import repair as RP
from snapdeck.sources.tables import append_fact, read_fact
from tests.builders import competitions, fact, manifest, raw, snapshot, ts

A1, A2 = "raw_standings_aa_20260501", "raw_standings_aa_20260502"
B1 = "raw_standings_bb_20260501"
OLD = ts("2026-05-03 06:00:00")
NOW = ts("2026-06-01 06:00:00")


def fact_of(name, teams, loaded=OLD):
    return [(name, t, 1.0, 1.0, 0.5, ts(f"{name[-8:-4]}-{name[-4:-2]}-{name[-2:]}").date(), 2026,
             loaded) for t in teams]


def test_torn_dates_are_replaced_and_others_kept(spark, scratch):
    fact_path = os.path.join(scratch, "fact")
    rows = (fact_of(A1, ("A", "B"))                     # torn: a team missing
            + fact_of(A2, ("A", "B", "C", "C"))         # torn: a team twice, raw still broken
            + fact_of(B1, ("X", "Y")))                  # complete, same date as A1
    append_fact(fact(spark, rows), fact_path)
    comps = competitions(spark, (("aa", 3), ("bb", 2)))
    m = manifest(spark, [(A1, "2026-05-01 08:00:00"), (A2, "2026-05-02 08:00:00"),
                         (B1, "2026-05-01 08:00:00")])
    r = raw(spark, snapshot(A1) + snapshot(A2, teams=("A", "B")) + snapshot(B1, teams=("X", "Y")))
    result = RP.repair_torn_fact_dates(spark, m, r, comps, fact_path, NOW)
    assert sorted(x["Team"] for x in result.replacements.collect()) == ["A", "B", "C"]
    assert [x["snapshot_name"] for x in result.unrepaired.collect()] == [A2]
    after = read_fact(spark, fact_path)
    got = sorted((x["snapshot_name"], x["Team"], x["ingested_at"]) for x in after.collect())
    assert got == sorted(
        [(A1, t, NOW) for t in ("A", "B", "C")]
        + [(A2, t, OLD) for t in ("A", "B", "C", "C")]
        + [(B1, t, OLD) for t in ("X", "Y")])
