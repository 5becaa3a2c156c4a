"""Sources: snapshot tables per day, logo folders, the dimension join."""

from __future__ import annotations

import os

import pytest

from snapdeck.operators import dimension as DM
from snapdeck.operators import quality as Q
from snapdeck.sources import snapshot_tables as ST
from snapdeck.sources.logos import read_logo_folder
from tests.builders import competitions, fact, raw, snapshot, ts


def test_snapshot_tables_are_discovered_and_unioned(spark):
    a, b = "raw_standings_lg_20260501", "raw_standings_lg_20260502"
    raw(spark, snapshot(a)).drop("snapshot_name").createOrReplaceTempView(a)
    raw(spark, snapshot(b)).drop("snapshot_name", "Season").createOrReplaceTempView(b)
    found = [r[0] for r in ST.discover_snapshot_tables(spark).collect()]
    assert found[:2] == [a, b]
    rows = ST.read_snapshot_tables(spark, [a, b])
    assert rows.count() == 6
    assert rows.filter("Season IS NULL").count() == 3
    with pytest.raises(ValueError):
        ST.read_snapshot_tables(spark, [a, b], strict=True)
    profiles = Q.snapshot_profiles(ST.discover_snapshot_tables(spark).filter(
        "snapshot_name IN ('raw_standings_lg_20260501', 'raw_standings_lg_20260502')"), rows,
        competitions(spark))
    assert {r["status"] for r in profiles.collect()} == {"PASS"}
    assert ST.read_snapshot_tables(spark, []).count() == 0


def test_logo_folder_reads_like_the_listing(spark, scratch):
    for rel, text in [("lg/light/aa_l.svg", "<svg>é</svg>"), ("lg/dark/aa_d.svg", "<svg/>"),
                      ("lg/README.txt", "notes")]:
        path = os.path.join(scratch, "logos", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)
    listing = read_logo_folder(spark, os.path.join(scratch, "logos"))
    got = sorted(tuple(r) for r in DM.logo_asset_index(listing).collect())
    assert got == [("lg", "aa", "dark", "<svg/>"), ("lg", "aa", "light", "<svg>é</svg>")]


def test_enrich_keeps_every_fact_row(spark):
    f = fact(spark, [("raw_standings_lg_20260501", t, 1.0, 1.0, 0.5, ts("2026-05-01").date(), 2026,
                      ts("2026-05-02 06:00:00")) for t in ("A", "B", "B")])
    dim = spark.createDataFrame([("lg", "A", "AA", "u1", "u2"), ("lg", "C", "CC", "u3", "u4")],
                                "competition_code string, Team string, TeamCode string, "
                                "LogoUrl string, LogoUrlDark string")
    out = DM.enrich_with_dimension(f, dim)
    assert out.count() == 3
    assert sorted((r["Team"], r["TeamCode"]) for r in out.collect()) == [
        ("A", "AA"), ("B", None), ("B", None)]


def test_serving_views_read_the_stored_tables(spark, scratch):
    from snapdeck.plans import serving
    from snapdeck.sources.tables import append_fact, append_log
    from tests.builders import log

    fact_path, log_path = os.path.join(scratch, "fact"), os.path.join(scratch, "log")
    row = ("raw_standings_lg_20260501", "A", 1.0, 1.0, 0.5, ts("2026-05-01").date(), 2026,
           ts("2026-05-02 06:00:00"))
    append_fact(fact(spark, [row]), fact_path)
    append_log(log(spark, [("raw_standings_lg_20260501", 3, 3, 0, "PASS", ts("2026-05-02 06:00:00"))]),
               log_path)
    f, lg = serving.publish_serving_views(spark, fact_path, log_path)
    assert f.columns == ["Team", "Wins", "Losses", "WinPct", "SnapshotDate", "Season", "ingested_at"]
    assert lg.columns == ["snapshot_name", "total_rows", "distinct_teams", "null_issues", "status"]
    append_fact(fact(spark, [row[:1] + ("B",) + row[2:]]), fact_path)
    assert spark.table("report_standings").count() == 2
    assert spark.table("report_validation_log").count() == 1
