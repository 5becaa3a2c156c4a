"""The ingest job: quarantine, violations, replacing snapshots, and reruns."""

from __future__ import annotations

import json
import os

from snapdeck import spec
from snapdeck.plans import ingest as IG
from snapdeck.sources.tables import read_raw
from tests.builders import competitions, day, ts


def response(fid, comp, date, fetched, teams, wins=1.0, status=200):
    # Made-up feed response for the test.
    doc = {"children": [{"name": "G", "standings": {"entries": [
        {"team": {"displayName": t}, "stats": [{"name": "wins", "value": wins},
                                               {"name": "losses", "value": 1.0},
                                               {"name": "winPercent", "value": 0.5}]}
        for t in teams]}}]}
    return (fid, comp, day(date), ts(fetched), status, json.dumps(doc))


def run(spark, scratch, rows):
    comps = competitions(spark, (("aa", 2), ("bb", 2)))
    pays = spark.createDataFrame(rows, spec.PAYLOAD_SCHEMA)
    paths = [os.path.join(scratch, k) for k in ("raw", "quarantine", "violations")]
    result = IG.ingest_payloads(spark, pays, comps, *paths)
    return result, read_raw(spark, paths[0])


def table(df):
    return sorted((r["snapshot_name"], r["Team"], r["Wins"]) for r in df.collect())


def test_ingest_writes_passing_snapshots_only(spark, scratch):
    rows = [
        response(1, 1, "2026-05-01", "2026-05-01 07:00:00", ("A", "B")),
        response(2, 2, "2026-05-01", "2026-05-01 07:00:00", ("X",)),           # fails: a team short
        (3, 1, day("2026-05-02"), ts("2026-05-02 07:00:00"), 500, None),      # made-up error response
    ]
    result, stored = run(spark, scratch, rows)
    assert table(stored) == [("raw_standings_aa_20260501", "A", 1.0),
                             ("raw_standings_aa_20260501", "B", 1.0)]
    assert [(r["snapshot_name"], r["rule"]) for r in result.violations.collect()] == [
        ("raw_standings_bb_20260501", "entity_count")]
    assert [(r["fetch_id"], r["reason"]) for r in result.quarantined.collect()] == [(3, "status")]
    assert stored.first()["SnapshotDate"] == ts("2026-05-01 00:00:00")


def test_newer_response_replaces_and_rerun_changes_nothing(spark, scratch):
    first = [response(1, 1, "2026-05-01", "2026-05-01 07:00:00", ("A", "B")),
             response(5, 2, "2026-05-01", "2026-05-01 07:00:00", ("X", "Y"))]
    _, stored = run(spark, scratch, first)
    assert len(table(stored)) == 4
    newer = first + [response(2, 1, "2026-05-01", "2026-05-01 09:00:00", ("A", "C"), wins=3.0)]
    _, stored = run(spark, scratch, newer)
    expected = [("raw_standings_aa_20260501", "A", 3.0), ("raw_standings_aa_20260501", "C", 3.0),
                ("raw_standings_bb_20260501", "X", 1.0), ("raw_standings_bb_20260501", "Y", 1.0)]
    assert table(stored) == expected
    _, stored = run(spark, scratch, newer)
    assert table(stored) == expected


def test_violations_of_a_snapshot_that_now_passes_are_cleared(spark, scratch):
    failing = [response(1, 1, "2026-05-01", "2026-05-01 07:00:00", ("A",)),
               response(2, 2, "2026-05-01", "2026-05-01 07:00:00", ("X",))]
    result, _ = run(spark, scratch, failing)
    assert result.violations.count() == 2
    result, _ = run(spark, scratch, [response(3, 1, "2026-05-01", "2026-05-01 09:00:00", ("A", "B"))])
    assert [r["snapshot_name"] for r in result.violations.collect()] == ["raw_standings_bb_20260501"]
    result, _ = run(spark, scratch, [response(4, 2, "2026-05-01", "2026-05-01 09:00:00", ("X", "Y"))])
    assert result.violations.count() == 0


def test_quarantine_keeps_other_responses_of_the_day(spark, scratch):
    for fid in (1, 2):
        # Made-up error responses of one day, landed in two runs.
        result, _ = run(spark, scratch, [(fid, 1, day("2026-05-02"), ts("2026-05-02 07:00:00"), 500, None)])
    assert sorted(r["fetch_id"] for r in result.quarantined.collect()) == [1, 2]
