"""Plan properties: no Python evaluation, pruned scans, a fixed number of Spark jobs per load."""

from __future__ import annotations

import inspect
import os
import re

import pytest

from pyspark.sql import functions as F

from snapdeck import queries, spec
from snapdeck.operators.quality import slice_count, snapshot_rows
from snapdeck.plans import load as L
from snapdeck.plans.ingest import replace_snapshots
from snapdeck.plans.versions import standings_versions
from snapdeck.sources.tables import read_raw, read_table
from tests.builders import competitions, manifest, raw, snapshot, ts

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")
PLAIN_QUERIES = [n for n, f in vars(queries).items()
                 if inspect.isfunction(f) and f.__module__ == queries.__name__
                 and not n.startswith("_") and n != "default_load_time"
                 and not n.startswith(("stream_", "ingest_", "refresh_"))]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLAIN_QUERIES))
def test_no_python_evaluation(spark, data_dir, name):
    df = getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_report_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(queries.team_count(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<snapshot_name:string,Team:string>" in plan


def _jobs_of_a_full_load(spark, scratch, days):
    names = [f"raw_standings_lg_202605{d:02d}" for d in range(1, days + 1)]
    m = manifest(spark, [(n, f"2026-05-{i + 1:02d} 08:00:00") for i, n in enumerate(names)])
    r = raw(spark, [row for n in names for row in snapshot(n)])
    sc = spark.sparkContext
    group = f"load-{days}"
    sc.setJobGroup(group, "count jobs")
    try:
        L.load_full(spark, m, r, competitions(spark), os.path.join(scratch, f"log{days}"),
                    os.path.join(scratch, f"fact{days}"), ts("2026-06-01 06:00:00"))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group))


def test_load_jobs_do_not_grow_with_snapshots(spark, scratch):
    # Fix the physical plan shape so that jobs count actions and stages only.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled",
                                             "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _compare_job_counts(spark, scratch)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def _compare_job_counts(spark, scratch):
    small, large = _jobs_of_a_full_load(spark, scratch, 2), _jobs_of_a_full_load(spark, scratch, 12)
    assert small == large, (small, large)


def test_wanted_dates_become_partition_filters(spark, scratch):
    from snapdeck.sources.tables import append_fact, read_fact, restrict_to
    from tests.builders import fact

    path = os.path.join(scratch, "fact")
    rows = [(f"raw_standings_lg_202605{d:02d}", "A", 1.0, 1.0, 0.5,
             ts(f"2026-05-{d:02d} 00:00:00").date(), 2026, ts("2026-06-01 06:00:00"))
            for d in range(1, 6)]
    append_fact(fact(spark, rows), path)
    wanted = spark.createDataFrame([(ts("2026-05-02 00:00:00").date(),)], "d date")
    restricted = restrict_to(read_fact(spark, path), "SnapshotDate", wanted)
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        filters = re.search(r"PartitionFilters: \[.*", plan_text(restricted)).group()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"SnapshotDate#\d+ >= .*subquery", filters) and re.search(r"SnapshotDate#\d+ <= .*subquery", filters)
    assert [r["SnapshotDate"].day for r in restricted.collect()] == [2]


@pytest.mark.parametrize("name,marker", [
    
    
    
    ("logo_data_uris", "UrlCodec.encode"), ("oversized_logo_uris", "UrlCodec.encode"),
])
def test_expensive_expressions_run_once(spark, data_dir, name, marker):
    plan = plan_text(getattr(queries, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert plan.count(marker) == 1


def test_a_load_of_one_day_reads_one_day_of_raw(spark, scratch):
    path = os.path.join(scratch, "raw")
    names = [f"raw_standings_lg_202605{d:02d}" for d in range(1, 6)]
    # The third snapshot is stamped a day after the date in its name.
    rows = [row for n in names for row in snapshot(n, stamp=ts("2026-05-04 00:00:00") if n.endswith("03") else None)]
    replace_snapshots(spark, raw(spark, rows), path, os.path.join(scratch, "work"))
    wanted = spark.createDataFrame([(names[2],)], "snapshot_name string")
    found = snapshot_rows(read_raw(spark, path), wanted)
    assert found.columns == list(spec.RAW_COLUMNS)
    assert {r["snapshot_name"] for r in found.collect()} == {names[2]} and found.count() == 3
    assert re.search(r"PartitionFilters: \[.*snapshot_day", plan_text(found))


def test_one_large_snapshot_is_joined_in_many_tasks(spark):
    name = "raw_standings_lg_20260501"
    rows = raw(spark, snapshot(name, teams=[f"T{i}" for i in range(4000)]))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(saved, ("false", "-1")):
        spark.conf.set(k, v)
    try:
        joined = snapshot_rows(rows, spark.createDataFrame([(name,)], "snapshot_name string"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 4000 and max(sizes) < 2000


def test_a_long_list_of_snapshots_is_not_multiplied(spark):
    for names, slices in ((0, 32), (1, 32), (4000, 8), (40_000, 1)):
        assert spark.range(1).select(slice_count(spark.range(names))).first()[0] == slices


def test_versions_compare_teams_without_a_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, folder, n) for n in ("standings_fact", "raw_standings", "snapshot_manifest", "competitions")]
    assert not re.search(r"Join.*Team", plan_text(standings_versions(*tables)))
