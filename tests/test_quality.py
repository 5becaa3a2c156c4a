"""Ingest rules and load profiles on corrupted copies of one clean snapshot."""

from __future__ import annotations

import pytest

from snapdeck.operators import quality as Q
from snapdeck.operators import verdicts as V
from tests.builders import competitions, log, manifest, raw, snapshot, ts

NAME = "raw_standings_lg_20260501"


def clean():
    return snapshot(NAME, teams=("A", "B", "C"))


def change(rows, i, **kw):
    fields = ["snapshot_name", "Team", "Wins", "Losses", "WinPct", "SnapshotDate", "Season"]
    r = list(rows[i])
    for k, v in kw.items():
        r[fields.index(k)] = v
    rows = list(rows)
    rows[i] = tuple(r)
    return rows


CASES = {
    "clean": (clean(), [], (3, 3, 0), "PASS"),
    "short": (clean()[:2], ["entity_count"], (2, 2, 0), "FAIL"),
    "extra copy": (clean() + [clean()[0]], ["unique"], (4, 3, 0), "FAIL"),
    "renamed": (change(clean(), 1, Team="A"), ["entity_count", "unique"], (3, 2, 0), "FAIL"),
    "null stats": (change(clean(), 0, Wins=None, Losses=None, WinPct=None),
                   ["not_null:Wins", "not_null:Losses", "not_null:WinPct"], (3, 3, 1), "FAIL"),
    "null team": (change(clean(), 0, Team=None), ["entity_count"], (3, 3, 1), "FAIL"),
    "extra null team": (clean() + [(NAME, None, 1.0, 1.0, 0.5, clean()[0][5], 2026)], [],
                        (4, 4, 1), "FAIL"),
    "winless": (change(clean(), 0, Wins=0.0), ["minimum:Wins"], (3, 3, 0), "PASS"),
    "bad ratio": (change(clean(), 0, WinPct=1.5), [], (3, 3, 0), "PASS"),
    "nan ratio": (change(clean(), 0, WinPct=float("nan")), ["not_null:WinPct"], (3, 3, 1), "FAIL"),
    "empty": ([], ["entity_count"], (0, 0, 0), "FAIL"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_corrupted_snapshot(spark, case):
    rows, rules, profile, status = CASES[case]
    m = manifest(spark, [(NAME, "2026-05-01 08:00:00")])
    r = raw(spark, rows) if rows else raw(spark, [])
    comps = competitions(spark)
    got = [(x["rule"] + (":" + x["column_name"] if x["column_name"] else ""))
           for x in Q.raw_ingest_violations(m, r, comps).orderBy("position").collect()]
    assert got == rules
    p = Q.snapshot_profiles(m, r, comps).first()
    assert (p["total_rows"], p["distinct_teams"], p["null_issues"]) == profile
    assert p["status"] == status


def test_failure_message_wording(spark):
    rows = change(change(clean()[:2], 0, Wins=None), 1, Losses=0.0)
    m = manifest(spark, [(NAME, "2026-05-01 08:00:00")])
    msg = Q.ingest_failure_messages(m, raw(spark, rows), competitions(spark)).first()
    assert msg["message"] == ("❌ DATA VALIDATION FAILED:\nExpected 3 teams, found 2\n"
                              "Null values found in column: Wins\nInvalid values in: Losses ")
    assert msg["lines"] == 3


def test_range_rule_is_opt_in(spark):
    rows = change(clean(), 0, WinPct=1.5)
    m = manifest(spark, [(NAME, "2026-05-01 08:00:00")])
    on = Q.IngestRules(check_range=True)
    got = [x["rule"] for x in Q.raw_ingest_violations(m, raw(spark, rows), competitions(spark),
                                                       on).collect()]
    assert got == ["range"]


@pytest.mark.parametrize("name", ["raw_standings_lg_20260501_backup", "raw_standings_lg_20260231",
                                  "raw_standings_xx_20260501", "other_lg_20260501"])
def test_unreadable_names_fail(spark, name):
    rows = [(name,) + r[1:] for r in clean()]
    m = manifest(spark, [(name, "2026-05-01 08:00:00")])
    assert Q.snapshot_profiles(m, raw(spark, rows), competitions(spark)).first()["status"] == "FAIL"


def test_current_verdict_prefers_newest_then_failure(spark):
    lg = log(spark, [
        (NAME, 3, 3, 0, "PASS", None),
        (NAME, 3, 2, 1, "FAIL", ts("2026-05-02 06:00:00")),
        (NAME, 3, 3, 0, "PASS", ts("2026-05-02 06:00:00")),
        ("other", 1, 1, 0, "FAIL", None),
        ("other", 3, 3, 0, "PASS", None),
    ])
    got = {r["snapshot_name"]: (r["status"], r["checks"]) for r in V.current_verdicts(lg).collect()}
    assert got == {NAME: ("FAIL", 3), "other": ("FAIL", 2)}
    failed = {r["snapshot_name"]: (r["fail_checks"], r["first_failed_at"])
              for r in V.failed_snapshots(lg).collect()}
    assert failed == {NAME: (1, ts("2026-05-02 06:00:00")), "other": (1, None)}


def test_approximate_team_count_is_close(spark):
    rows = []
    for d in range(1, 21):
        rows += snapshot(f"raw_standings_lg_202605{d:02d}", teams=[f"T{i}" for i in range(d * 40)])
    est = Q.approx_team_count(raw(spark, rows)).first()
    assert abs(est["approx_teams"] - 800) <= 0.05 * 800
