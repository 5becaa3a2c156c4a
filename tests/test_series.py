"""Standings over time on small tables whose results can be read off: gaps, ties, reloads and corrections."""

from __future__ import annotations

import os
from snapdeck.plans import versions
from snapdeck.sources.tables import read_table
from tests.builders import competitions, day, fact, manifest, raw, snapshot, ts

LOADED, RELOADED = ts("2026-06-01 06:00:00"), ts("2026-06-02 06:00:00")


def standing(date, team, wins, losses=1.0, at=LOADED):
    name = f"raw_standings_lg_{date.replace('-', '')}"
    return name, team, float(wins), losses, wins / (wins + losses), day(date), 2026, at


def rows(df, *columns):
    return sorted(tuple(str(v) if hasattr(v, "year") else v for v in r) for r in df.select(*columns).collect())


def test_corrections_add_versions_and_reruns_add_none(spark, scratch):
    name = "raw_standings_lg_20260501"
    table = fact(spark, [standing("2026-05-01", team, 3) for team in "ABX"] + [standing("2026-05-01", "A", 3, at=RELOADED)])
    landed, comps = manifest(spark, [(name, "2026-05-01 08:00:00")]), competitions(spark)
    path = os.path.join(scratch, "history")

    def record(wins, loaded_at, teams=("A", "B", "C")):
        current = raw(spark, [(*row[:4], row[2] / (row[2] + row[3]), *row[5:])
                              for row in snapshot(name, teams, wins, [1.0] * len(teams))])
        found = versions.record_versions(spark, table, current, landed, comps, path, ts(loaded_at))
        return rows(found, "Team", "version", "Wins", "valid_from", "valid_to")

    first, third, fifth = "2026-06-03 00:00:00", "2026-06-05 00:00:00", "2026-06-07 00:00:00"
    expected = [("A", 1, 3.0, str(LOADED), None), ("B", 1, 3.0, str(LOADED), first), ("B", 2, 4.0, first, None),
                ("C", 1, 3.0, first, None), ("X", 1, 3.0, str(LOADED), first)]
    assert record([3.0, 4.0, 3.0], first) == expected
    assert record([3.0, 4.0, 3.0], "2026-06-04 00:00:00") == expected
    # A snapshot that fails its checks leaves the history alone.
    assert record([9.0, 9.0], "2026-06-04 12:00:00", ("A", "B")) == expected
    back = record([3.0, 3.0, 3.0], third, ("A", "B", "X"))
    assert back == [("A", 1, 3.0, str(LOADED), None), ("B", 1, 3.0, str(LOADED), first), ("B", 2, 4.0, first, third),
                    ("B", 3, 3.0, third, None), ("C", 1, 3.0, first, third), ("X", 1, 3.0, str(LOADED), first),
                    ("X", 2, 3.0, third, None)]
    assert record([3.0, 3.0, 3.0], fifth, ("A", "B", "X")) == back
