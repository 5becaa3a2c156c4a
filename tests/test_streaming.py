"""Streams over landing folders: batch boundaries, restarts and late arrivals."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.operators.catalog import competition_freshness
from snapdeck.sources.tables import read_fact, read_log, read_raw
from snapdeck.streaming import freshness as FS
from snapdeck.streaming import ingest as IS
from snapdeck.streaming import load as LS
from tests.builders import competitions, day, fact, manifest, raw, snapshot, ts


def land(spark, df, folder, name):
    """Write one landing file into a stream source folder."""
    tmp = os.path.join(folder + "_staging", name)
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, f"{name}.parquet"))


def test_freshness_resumes_without_double_counting(spark, scratch):
    src = os.path.join(scratch, "src")
    root = src
    batches = [
        [("raw_standings_aa_20260501", "2026-05-01 07:00:00"),
         ("raw_standings_bb_20260501", "2026-05-01 08:00:00")],
        [("raw_standings_aa_20260502", "2026-05-02 07:00:00"),
         ("raw_standings_aa_20260231", "2026-05-02 07:30:00")],
        [("raw_standings_aa_20260501", "2026-05-06 07:00:00"),   # late re-landing of an old day
         ("raw_standings_bb_20260503", "2026-05-03 09:00:00")],
    ]
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for i, rows in enumerate(batches):
        land(spark, manifest(spark, rows), os.path.join(root, "snapshot_manifest"), f"b{i}")
        FS.run_competition_freshness(spark, root, out, ckpt, max_files_per_trigger=1).awaitTermination()
    got = {r["competition_code"]: (r["latest_landed_date"], r["last_landed_at"], r["landings"])
           for r in spark.read.parquet(out).collect()}
    assert got == {"aa": (day("2026-05-02"), ts("2026-05-06 07:00:00"), 3),
                   "bb": (day("2026-05-03"), ts("2026-05-03 09:00:00"), 2)}
    every = manifest(spark, [r for b in batches for r in b])
    batch = {r["competition_code"]: r["latest_landed_date"]
             for r in competition_freshness(fact(spark, []), every).collect()}
    assert batch == {k: v[0] for k, v in got.items()}


def test_freshness_streams_a_folder_named_like_a_file(spark, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    folder = os.path.join(src, "snapshot_manifest.parquet")
    for part, name in enumerate(("raw_standings_aa_20260501", "raw_standings_aa_20260502")):
        land(spark, manifest(spark, [(name, "2026-05-03 07:00:00")]), folder, f"part-{part}")
    FS.run_competition_freshness(spark, src, out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [
        ("aa", day("2026-05-02"), ts("2026-05-03 07:00:00"), 2)]


def _response(fid, fetched, teams, wins=1.0):
    # Made-up feed response for the test.
    doc = {"children": [{"name": "G", "standings": {"entries": [
        {"team": {"displayName": t}, "stats": [{"name": "wins", "value": wins},
                                               {"name": "losses", "value": 1.0},
                                               {"name": "winPercent", "value": 0.5}]}
        for t in teams]}}]}
    return (fid, 1, day("2026-05-01"), ts(fetched), 200, json.dumps(doc))


def test_ingest_stream_keeps_the_newest_passing_response(spark, scratch):
    root = os.path.join(scratch, "src")
    folder = os.path.join(root, "standings_payloads")
    comps = competitions(spark, (("lg", 2),))
    paths = {k: os.path.join(scratch, k) for k in ("raw", "kept", "quarantine", "ckpt")}

    def run(i, rows):
        land(spark, spark.createDataFrame(rows, spec.PAYLOAD_SCHEMA), folder, f"b{i}")
        IS.run_stream_ingest(spark, root, comps, paths["raw"], paths["kept"], paths["quarantine"],
                             paths["ckpt"]).awaitTermination()
        return sorted((r["Team"], r["Wins"]) for r in read_raw(spark, paths["raw"]).collect())

    assert run(0, [_response(10, "2026-05-01 07:00:00", ("A", "B"), 1.0)]) == [("A", 1.0), ("B", 1.0)]
    # A newer response that fails its checks never replaces rows.
    assert run(1, [_response(11, "2026-05-01 09:00:00", ("A",), 5.0)]) == [("A", 1.0), ("B", 1.0)]
    # A passing response older than the one kept arrives late and changes nothing.
    assert run(2, [_response(9, "2026-05-01 06:00:00", ("A", "B"), 7.0)]) == [("A", 1.0), ("B", 1.0)]
    assert run(3, [_response(12, "2026-05-01 10:00:00", ("A", "B"), 2.0)]) == [("A", 2.0), ("B", 2.0)]
    quarantined = {r["fetch_id"] for r in spark.read.parquet(paths["quarantine"]).collect()}
    assert quarantined == {11}


def test_load_stream_skips_failures_and_never_loads_twice(spark, scratch):
    root = os.path.join(scratch, "src")
    folder = os.path.join(root, "snapshot_manifest")
    comps = competitions(spark)
    d1, d2 = "raw_standings_lg_20260501", "raw_standings_lg_20260502"
    log_path, fact_path, ckpt = (os.path.join(scratch, k) for k in ("log", "fact", "ckpt"))
    broken = raw(spark, snapshot(d1) + snapshot(d2)[:2])
    land(spark, manifest(spark, [(d1, "2026-05-01 08:00:00"), (d2, "2026-05-02 08:00:00")]),
         folder, "b0")
    LS.run_stream_load(spark, root, broken, comps, log_path, fact_path, ckpt).awaitTermination()
    assert {r[0] for r in read_fact(spark, fact_path).select("snapshot_name").collect()} == {d1}
    repaired = raw(spark, snapshot(d1, wins=[9.0, 9.0, 9.0]) + snapshot(d2))
    land(spark, manifest(spark, [(d2, "2026-05-03 08:00:00"), (d1, "2026-05-03 09:00:00")]),
         folder, "b1")
    LS.run_stream_load(spark, root, repaired, comps, log_path, fact_path, ckpt).awaitTermination()
    f = read_fact(spark, fact_path)
    assert f.count() == 6
    assert f.filter(F.col("snapshot_name") == d1).agg(F.max("Wins")).first()[0] == 3.0
    statuses = sorted((r["snapshot_name"], r["status"]) for r in read_log(spark, log_path).collect())
    assert statuses == [(d1, "PASS"), (d2, "FAIL"), (d2, "PASS")]
