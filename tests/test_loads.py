"""Multi-run load scenarios: reruns, corrections, mixed batches, crashes and schema gaps."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from snapdeck.plans import load as L
from snapdeck.sources.tables import append_log, read_fact, read_log
from tests.builders import competitions, log, manifest, raw, snapshot, ts

D1, D2, D3 = "raw_standings_lg_20260501", "raw_standings_lg_20260502", "raw_standings_lg_20260503"
T1 = ts("2026-05-04 06:00:00")
T2 = ts("2026-05-05 06:00:00")
T3 = ts("2026-05-06 06:00:00")


def stores(scratch):
    return os.path.join(scratch, "log"), os.path.join(scratch, "fact")


def fact_rows(spark, path):
    return sorted((r["snapshot_name"], r["Team"], r["Wins"]) for r in read_fact(spark, path).collect())


@pytest.mark.parametrize("loader", ["full", "incremental"])
def test_two_days_then_rerun(spark, scratch, loader):
    log_path, fact_path = stores(scratch)
    m = manifest(spark, [(D1, "2026-05-01 08:00:00"), (D2, "2026-05-02 08:00:00")])
    r = raw(spark, snapshot(D1) + snapshot(D2))
    run = L.load_full if loader == "full" else L.load_incremental
    first = run(spark, m, r, competitions(spark), log_path, fact_path, T1)
    second = run(spark, m, r, competitions(spark), log_path, fact_path, T2)
    assert (first.appended, second.appended) == (6, 0)
    f = read_fact(spark, fact_path)
    assert f.count() == 6
    assert {x[0] for x in f.select("ingested_at").distinct().collect()} == {T1}
    assert {x[0] for x in f.select("SnapshotDate").distinct().collect()} == {
        ts("2026-05-01").date(), ts("2026-05-02").date()}


def test_correction_after_load_does_not_reach_the_fact(spark, scratch):
    log_path, fact_path = stores(scratch)
    m = manifest(spark, [(D1, "2026-05-01 08:00:00")])
    L.load_incremental(spark, m, raw(spark, snapshot(D1)), competitions(spark), log_path,
                       fact_path, T1)
    corrected = raw(spark, snapshot(D1, wins=[9.0, 9.0, 9.0]))
    again = L.load_incremental(spark, m, corrected, competitions(spark), log_path, fact_path, T2)
    assert again.appended == 0
    assert {r[2] for r in fact_rows(spark, fact_path)} == {1.0, 2.0, 3.0}


def _mixed(spark):
    m = manifest(spark, [(D1, "2026-05-01 08:00:00"), (D2, "2026-05-02 08:00:00")])
    bad = raw(spark, snapshot(D1) + snapshot(D2)[:2])
    return m, bad


@pytest.mark.parametrize("retry,expected", [(True, 6), (False, 0)])
def test_mixed_batch_then_repair(spark, scratch, retry, expected):
    log_path, fact_path = stores(scratch)
    m, bad = _mixed(spark)
    comps = competitions(spark)
    with pytest.raises(L.GateClosed):
        L.load_incremental(spark, m, bad, comps, log_path, fact_path, T1, retry_unloaded=retry)
    assert read_log(spark, log_path).count() == 2
    assert read_fact(spark, fact_path).count() == 0
    repaired = raw(spark, snapshot(D1) + snapshot(D2))
    out = L.load_incremental(spark, m, repaired, comps, log_path, fact_path, T2,
                             retry_unloaded=retry)
    assert out.appended == expected


@pytest.mark.parametrize("retry,expected", [(True, {D1, D3}), (False, {D3})])
def test_repeat_failure_does_not_block_later_days(spark, scratch, retry, expected):
    log_path, fact_path = stores(scratch)
    m, bad = _mixed(spark)
    comps = competitions(spark)
    with pytest.raises(L.GateClosed):
        L.load_incremental(spark, m, bad, comps, log_path, fact_path, T1, retry_unloaded=retry)
    m3 = m.unionByName(manifest(spark, [(D3, "2026-05-03 08:00:00")]))
    r3 = bad.unionByName(raw(spark, snapshot(D3)))
    L.load_incremental(spark, m3, r3, comps, log_path, fact_path, T3, retry_unloaded=retry)
    assert {r[0] for r in fact_rows(spark, fact_path)} == expected


def test_resume_after_stop_between_log_and_fact(spark, scratch):
    log_path, fact_path = stores(scratch)
    m = manifest(spark, [(D1, "2026-05-01 08:00:00")])
    # The log holds the PASS verdict of a run that stopped before its fact write.
    append_log(log(spark, [(D1, 3, 3, 0, "PASS", T1)]), log_path)
    out = L.load_incremental(spark, m, raw(spark, snapshot(D1)), competitions(spark), log_path,
                             fact_path, T2)
    assert out.appended == 3


def test_missing_season_becomes_null(spark, scratch):
    log_path, fact_path = stores(scratch)
    m = manifest(spark, [(D1, "2026-05-01 08:00:00")])
    r = raw(spark, snapshot(D1)).drop("Season")
    L.load_full(spark, m, r, competitions(spark), log_path, fact_path, T1)
    assert {x[0] for x in read_fact(spark, fact_path).select("Season").collect()} == {None}


def test_unknown_column_is_rejected(spark, scratch):
    log_path, fact_path = stores(scratch)
    m = manifest(spark, [(D1, "2026-05-01 08:00:00")])
    r = raw(spark, snapshot(D1)).withColumn("Extra", F.lit(1))
    with pytest.raises(ValueError):
        L.load_full(spark, m, r, competitions(spark), log_path, fact_path, T1)


def test_full_load_gate_and_skip(spark, scratch):
    log_path, fact_path = stores(scratch)
    m, bad = _mixed(spark)
    comps = competitions(spark)
    with pytest.raises(L.GateClosed) as stop:
        L.load_full(spark, m, bad, comps, log_path, fact_path, T1)
    assert stop.value.failed == 1
    assert read_fact(spark, fact_path).count() == 0
    assert read_log(spark, log_path).count() == 2
    out = L.load_full(spark, m, bad, comps, log_path, fact_path, T2, on_failure="skip")
    assert out.appended == 3
    assert read_log(spark, log_path).count() == 2


def test_full_and_incremental_agree_on_valid_input(spark, scratch):
    m = manifest(spark, [(D1, "2026-05-01 08:00:00"), (D2, "2026-05-02 08:00:00"),
                         (D3, "2026-05-03 08:00:00")])
    r = raw(spark, snapshot(D1) + snapshot(D2) + snapshot(D3))
    comps = competitions(spark)
    a_log, a_fact = stores(os.path.join(scratch, "a"))
    b_log, b_fact = stores(os.path.join(scratch, "b"))
    L.load_full(spark, m, r, comps, a_log, a_fact, T1)
    L.load_incremental(spark, m, r, comps, b_log, b_fact, T1)
    assert fact_rows(spark, a_fact) == fact_rows(spark, b_fact)
