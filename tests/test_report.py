"""Report semantics: slicers, two readings of 'latest', tied leaders, rankings, scores."""

from __future__ import annotations

import pytest

from snapdeck.operators import report as RP
from snapdeck.spec import Slicers
from tests.builders import day, fact, ts

N1, N2, N3 = "raw_standings_lg_20260501", "raw_standings_lg_20260502", "raw_standings_lg_20260503"


def row(name, team, w, lo, pct, loaded, d=None):
    d = d or day(f"{name[-8:-4]}-{name[-4:-2]}-{name[-2:]}")
    return (name, team, w, lo, pct, d, 2026, ts(loaded))


def test_latest_by_date_and_by_load_differ(spark):
    f = fact(spark, [
        row(N2, "A", 2.0, 1.0, 0.667, "2026-05-03 06:00:00"),
        row(N1, "A", 1.0, 1.0, 0.5, "2026-05-09 06:00:00"),   # day 1 loaded after day 2
    ])
    by_date = RP.standings_scatter_latest_date(f).first()
    by_load = RP.standings_scatter_latest_load(f).first()
    assert (by_date["Wins"], by_load["Wins"]) == (2.0, 1.0)


def test_backfill_sums_all_dates_of_the_latest_load(spark):
    f = fact(spark, [
        row(N1, "A", 1.0, 1.0, 0.5, "2026-05-04 06:00:00"),
        row(N2, "A", 2.0, 1.0, 0.667, "2026-05-04 06:00:00"),
        row(N3, "A", 5.0, 1.0, 0.8, "2026-05-03 06:00:00"),
    ])
    got = RP.standings_scatter_latest_load(f).first()
    assert (got["Wins"], got["Losses"]) == (3.0, 2.0)
    assert RP.latest_loaded_standings(f).count() == 2


def test_tied_leaders_show_independent_aggregates(spark):
    f = fact(spark, [
        row(N1, "B", 10.0, 5.0, 0.667, "2026-05-02 06:00:00"),
        row(N1, "A", 10.0, 2.0, 0.833, "2026-05-02 06:00:00"),
        row(N1, "C", 3.0, 12.0, 0.2, "2026-05-02 06:00:00"),
    ])
    rec = RP.most_wins_record(f).first()
    assert (rec["most_wins"], rec["losses"], rec["team"]) == (10.0, 5.0, "A")
    assert RP.most_losses(f).first()["team"] == "C"


def test_top_k_keeps_ties_at_the_boundary(spark):
    f = fact(spark, [row(N1, t, w, 1.0, 0.5, "2026-05-02 06:00:00")
                     for t, w in [("A", 9.0), ("B", 8.0), ("C", 8.0), ("D", 7.0)]])
    got = sorted((r["Team"], r["rank"]) for r in RP.top_teams_by_max_wins(f, k=2).collect())
    assert got == [("A", 1), ("B", 2), ("C", 2)]


def test_slicers(spark):
    f = fact(spark, [
        row(N1, "A", 1.0, 1.0, 0.5, "2026-05-02 06:00:00"),
        row(N2, "B", 1.0, 1.0, None, "2026-05-03 06:00:00"),
        row(N3, "C", 1.0, 1.0, 0.9, "2026-05-04 06:00:00"),
    ])
    teams = lambda s: sorted(r["Team"] for r in RP.filtered_standings(f, s).collect())
    assert teams(Slicers()) == ["A", "B", "C"]
    assert teams(Slicers(date_from="2026-05-02")) == ["B", "C"]
    assert teams(Slicers(pct_from=0.0)) == ["A", "C"]
    assert teams(Slicers(teams=("A",), exclude=True)) == ["B", "C"]
    assert teams(Slicers(teams=("A", "C"), date_to="2026-05-02")) == ["A"]
    many = tuple(f"T{i}" for i in range(500)) + ("B",)
    assert teams(Slicers(teams=many)) == ["B"]
    assert teams(Slicers(teams=many, exclude=True)) == ["A", "C"]


def test_slicers_apply_before_ranking(spark):
    f = fact(spark, [
        row(N1, "A", 9.0, 1.0, 0.9, "2026-05-02 06:00:00"),
        row(N1, "B", 5.0, 1.0, 0.8, "2026-05-02 06:00:00"),
    ])
    assert RP.most_wins(f, Slicers(teams=("B",))).first()["team"] == "B"


@pytest.mark.parametrize("sums,expected", [
    ((0.3, 0.4995, 0.5, 0.75), [-1.0, -0.5, 0.0, 1.0]),
    ((0.5, 0.2), [0.0, -1.0]),
])
def test_diverging_scores(spark, sums, expected):
    f = fact(spark, [row(N1, f"T{i}", 1.0, 1.0, s, "2026-05-02 06:00:00")
                     for i, s in enumerate(sums)])
    got = {r["Team"]: r["score"] for r in RP.winpct_diverging_scores(f).collect()}
    assert [round(got[f"T{i}"], 9) for i in range(len(sums))] == expected


def test_daily_changes_use_the_latest_load_of_each_date(spark):
    f = fact(spark, [
        row(N1, "A", 1.0, 1.0, 0.5, "2026-05-02 06:00:00"),
        row(N3, "A", 4.0, 2.0, 0.667, "2026-05-04 06:00:00"),
        row(N3, "A", 5.0, 2.0, 0.714, "2026-05-05 06:00:00"),
    ])
    got = sorted((r["SnapshotDate"], r["previous_date"], r["wins_change"])
                 for r in RP.team_daily_changes(f).collect())
    assert got == [(day("2026-05-01"), None, None), (day("2026-05-03"), day("2026-05-01"), 4.0)]


def test_games_behind(spark):
    f = fact(spark, [
        row(N1, "A", 10.0, 2.0, 0.833, "2026-05-02 06:00:00"),
        row(N1, "B", 8.0, 6.0, 0.571, "2026-05-02 06:00:00"),
        row(N1, "C", 7.0, 1.0, 0.875, "2026-05-02 06:00:00"),
    ])
    got = {r["Team"]: r["games_behind"] for r in RP.games_behind(f).collect()}
    assert got == {"A": 0.0, "B": 3.0, "C": 1.0}
