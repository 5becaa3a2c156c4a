"""The daily refresh: its tables after one run, after a rerun, and after a stop at every write."""

from __future__ import annotations

import json

import pytest

from snapdeck import spec
from snapdeck.plans import refresh
from snapdeck.plans.load import GateClosed
from snapdeck.plans.refresh import Stores, refresh_standings
from snapdeck.sources.tables import append_fact, overwrite_partitions, read_fact, read_log, read_or_empty, read_raw
from tests.builders import competitions, day, fact, manifest, raw, snapshot, ts

OLD, BAD, NEW = (f"raw_standings_aa_2026050{i}" for i in (1, 2, 3))
FIRST, SECOND = ts("2026-05-04 06:00:00"), ts("2026-05-05 06:00:00")


def response(fetch_id, date, teams, wins):
    # Made-up feed response for the test.
    entries = [{"team": {"displayName": team}, "stats": [
        {"name": "wins", "value": wins}, {"name": "losses", "value": 2}, {"name": "winPercent", "value": 0.5}]}
        for team in teams]
    body = json.dumps({"children": [{"name": "G", "standings": {"entries": entries}}]})
    return fetch_id, 1, day(date), ts(f"{date} 07:00:00"), 200, body


@pytest.fixture()
def tables(spark, scratch):
    """One loaded day, one landed day that fails, and responses for a new day and for one with a team short."""
    stores = Stores.below(scratch)
    rows = raw(spark, snapshot(OLD, ("A", "B")) + snapshot(BAD, ("A",)))
    overwrite_partitions(rows.selectExpr("*", "to_date(SnapshotDate) snapshot_day"), stores.raw, spec.RAW_PARTITION)
    manifest(spark, [(OLD, "2026-05-01 08:00:00"), (BAD, "2026-05-02 08:00:00")]).write.parquet(stores.manifest)
    loaded = [(*row[:5], row[5].date(), row[6], ts("2026-05-02 06:00:00")) for row in snapshot(OLD, ("A", "B"))]
    append_fact(fact(spark, loaded), stores.fact)
    payloads = spark.createDataFrame(
        [response(1, "2026-05-01", "AB", 9.0), response(2, "2026-05-03", "AB", 4.0), response(3, "2026-05-04", "A", 4.0),
         (4, 1, day("2026-05-05"), ts("2026-05-05 07:00:00"), 500, None)], spec.PAYLOAD_SCHEMA)
    return stores, payloads, competitions(spark, (("aa", 2),))


def contents(spark, stores):
    """All tables without their load times."""
    return {
        "raw": sorted((r.snapshot_name, r.Team, r.Wins) for r in read_raw(spark, stores.raw).collect()),
        "manifest": sorted(r.snapshot_name for r in read_or_empty(spark, stores.manifest, spec.MANIFEST_SCHEMA).collect()),
        "log": sorted((r.snapshot_name, r.status) for r in read_log(spark, stores.log).collect()),
        "fact": sorted((r.snapshot_name, r.Team, r.Wins) for r in read_fact(spark, stores.fact).collect()),
    }


EXPECTED = {
    "raw": [(OLD, "A", 9.0), (OLD, "B", 9.0), (BAD, "A", 1.0), (NEW, "A", 4.0), (NEW, "B", 4.0)],
    "manifest": [OLD, OLD, BAD, NEW],
    "log": [(BAD, "FAIL"), (NEW, "PASS")],
    "fact": [(OLD, "A", 1.0), (OLD, "B", 2.0), (NEW, "A", 4.0), (NEW, "B", 4.0)],
}


def test_one_run_and_a_rerun(spark, tables):
    stores, payloads, comps = tables
    added = refresh_standings(spark, payloads, comps, stores, FIRST)
    assert sorted((r.snapshot_name, r.Team, r.SnapshotDate, r.ingested_at) for r in added.collect()) == [
        (NEW, team, day("2026-05-03"), FIRST) for team in "AB"]
    assert contents(spark, stores) == EXPECTED
    assert spark.table("report_standings").count() == 4
    assert refresh_standings(spark, payloads, comps, stores, SECOND).count() == 0
    assert contents(spark, stores)["fact"] == EXPECTED["fact"]


class Stopped(Exception):
    pass


@pytest.mark.parametrize(("write", "when"), [
    ("ingest_payloads", "after"), ("append_log", "halfway"), ("append_fact", "halfway"), ("publish_serving_views", "before")])
def test_a_stopped_run_is_finished_by_the_next(spark, tables, monkeypatch, write, when):
    stores, payloads, comps = tables
    original = getattr(refresh, write)

    def stop(*args, **kwargs):
        if when == "halfway" and write.startswith("append"):
            original(args[0].limit(1), *args[1:])
        elif when == "after":
            original(*args, **kwargs)
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(refresh, write, stop)
        with pytest.raises(Stopped):
            refresh_standings(spark, payloads, comps, stores, FIRST)
    nothing_new = payloads.limit(0)
    refresh_standings(spark, payloads if write == "ingest_payloads" else nothing_new, comps, stores, SECOND)
    found = contents(spark, stores)
    assert found["fact"] == EXPECTED["fact"]
    assert found["raw"] == EXPECTED["raw"]
    # The run after it checks the failing day again, under its own time.
    assert found["log"] == [(BAD, "FAIL"), *EXPECTED["log"]]
    assert {r.ingested_at for r in read_fact(spark, stores.fact).where(f"snapshot_name = '{NEW}'").collect()} == {FIRST}


def test_the_gate_stops_on_a_first_failure_only(spark, tables):
    stores, payloads, comps = tables
    with pytest.raises(GateClosed):
        refresh_standings(spark, payloads, comps, stores, FIRST, stop_on_failure=True)
    assert contents(spark, stores)["fact"] == EXPECTED["fact"][:2]
    refresh_standings(spark, payloads, comps, stores, SECOND, stop_on_failure=True)
    assert contents(spark, stores)["fact"] == EXPECTED["fact"]
