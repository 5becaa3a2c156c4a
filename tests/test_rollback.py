"""Taking back loads: what is withdrawn, loaded again or left empty, also after a stop at any write."""

from __future__ import annotations

import pytest

from snapdeck.plans import rollback
from snapdeck.plans.refresh import Run
from snapdeck.sources.tables import append_fact, read_fact, read_log
from tests.builders import competitions, day, fact, manifest, raw, snapshot, ts

EARLY, SINCE, LATE = ts("2026-05-05 06:00:00"), ts("2026-05-10 00:00:00"), ts("2026-05-10 06:00:00")
NOW, LATER = ts("2026-06-01 06:00:00"), ts("2026-06-02 06:00:00")
GOOD, MIXED, BROKEN, GONE, NEVER = (f"raw_standings_aa_2026050{i}" for i in range(1, 6))
OTHER = "raw_standings_bb_20260503"


def rows_of(name, teams, loaded):
    return [(name, team, 50.0, 1.0, 0.5, day(f"{name[-8:-4]}-{name[-4:-2]}-{name[-2:]}"), 2026, loaded) for team in teams]


@pytest.fixture()
def stores(spark, scratch):
    """A faulty load at the very start of the withdrawn time, beside rows of an earlier one."""
    append_fact(fact(spark, rows_of(GOOD, "AB", SINCE) + rows_of(MIXED, "AA", EARLY) + rows_of(MIXED, "B", LATE)
                     + rows_of(BROKEN, "AB", LATE) + rows_of(GONE, "AB", LATE) + rows_of(OTHER, "XY", EARLY)),
                f"{scratch}/fact")
    names = [GOOD, MIXED, BROKEN, NEVER, OTHER]
    tables = (manifest(spark, [(name, "2026-05-06 08:00:00") for name in names]),
              raw(spark, [row for name in names for row in snapshot(name, "A" if name == BROKEN else "AB")]),
              competitions(spark, (("aa", 2), ("bb", 2))))
    return tables, [f"{scratch}/{name}" for name in ("log", "fact", "runs")]


def contents(df):
    return sorted((r.snapshot_name, r.Team, r.Wins, r.ingested_at) for r in df.collect())


def expected(loaded):
    return sorted([(GOOD, "A", 1.0, loaded), (GOOD, "B", 2.0, loaded), (MIXED, "A", 50.0, EARLY), (MIXED, "A", 50.0, EARLY),
                   (OTHER, "X", 50.0, EARLY), (OTHER, "Y", 50.0, EARLY)])


def test_emptied_days_are_loaded_again_and_others_stay(spark, stores):
    tables, paths = stores
    result = rollback.roll_back_loads(spark, *tables, *paths, SINCE, NOW)
    assert contents(result.fact) == expected(NOW)
    assert sorted((r.snapshot_name, r.status) for r in result.empty_days.collect()) == [(BROKEN, "FAIL"), (GONE, None)]
    assert sorted((r.snapshot_name, r.status) for r in read_log(spark, paths[0]).collect()) == [(GOOD, "PASS"), (BROKEN, "FAIL")]
    assert contents(rollback.roll_back_loads(spark, *tables, *paths, SINCE, LATER).fact) == expected(LATER)


def test_nothing_to_withdraw(spark, stores):
    tables, paths = stores
    before = contents(read_fact(spark, paths[1]))
    assert contents(rollback.roll_back_loads(spark, *tables, *paths, NOW, LATER).fact) == before


@pytest.mark.parametrize("stop", ["days", "verdicts", "content", "emptied dates", "append_log", "finished"])
def test_a_stopped_run_is_finished_by_the_next(spark, stores, monkeypatch, stop):
    tables, paths = stores

    class Stopped(Exception):
        pass

    def fail(*_args, **_kwargs):
        raise Stopped

    with monkeypatch.context() as patch:
        if stop == "append_log":
            patch.setattr(rollback, stop, fail)
        elif stop == "emptied dates":  # after the good partitions were replaced
            write = rollback.overwrite_partitions
            patch.setattr(rollback, "overwrite_partitions", lambda *args: fail(write(*args)))
        else:
            decided = Run.decided
            patch.setattr(Run, "decided", lambda run, step, *args: fail() if step == stop else decided(run, step, *args))
        with pytest.raises(Stopped):
            rollback.roll_back_loads(spark, *tables, *paths, SINCE, NOW)
    assert contents(rollback.roll_back_loads(spark, *tables, *paths, SINCE, LATER).fact) == expected(NOW)
    assert read_log(spark, paths[0]).count() == 2
