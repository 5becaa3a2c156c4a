"""Replay of the daily incremental load over the whole landing history.

A daily schedule runs the incremental load once per landing day D, on the
manifest rows landed before D+1, with the load time D+1 06:00.  Because the
raw snapshots and therefore every verdict stay fixed during a replay, the
outcome has a closed form that Spark computes in one plan instead of one job
per day:

* run D stops exactly when some failing snapshot lands for the first time on
  D (that is its first-time failure; later runs skip it as a repeat);
* a passing snapshot first landed on day L is loaded by the first run on or
  after L that does not stop, and by no other run;
* every run logs each snapshot that is pending then: landed, and not loaded
  by an earlier run.

The per-day calendar (one row per day, never per snapshot) carries the
"next open run" through a running minimum; snapshots join it on their first
landing day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import name_date
from snapdeck.operators.catalog import named_snapshots
from snapdeck.operators.quality import (
    DEFAULT_RULES, profile_columns, snapshot_rows, snapshot_summary)
from snapdeck.sources.tables import append_fact, append_log, conform
from snapdeck.spec import SNAPSHOT_PREFIX

RUN_TIME = dt.time(6, 0)


def _run_stamp(day_col, run_time: dt.time = RUN_TIME):
    """Load time of the run for landing day D: D+1 at ``run_time``."""
    seconds = run_time.hour * 3600 + run_time.minute * 60 + run_time.second
    return (F.date_add(day_col, 1).cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds)))


def replay_schedule(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                    prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per landed name: its verdict, first landing day, and the run day that loads it (or NULL)."""
    first = manifest.groupBy("snapshot_name").agg(F.to_date(F.min("landed_at")).alias("first_day"))
    named = named_snapshots(manifest, competitions, prefix)
    summary = snapshot_summary(raw, DEFAULT_RULES)
    zero = [c for c in summary.columns if c != "snapshot_name"]
    verdicts = profile_columns(named.join(summary, "snapshot_name", "left").fillna(0, subset=zero))
    names = verdicts.join(first, "snapshot_name")
    stops = (names.filter(F.col("status") == spec.FAIL)
                  .select(F.col("first_day").alias("day")).distinct()
                  .withColumn("stops", F.lit(True)))
    # Days on which snapshots only land again are run days too.
    bounds = manifest.agg(F.to_date(F.min("landed_at")).alias("lo"), F.to_date(F.max("landed_at")).alias("hi"))
    days = (bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
                  .join(stops, "day", "left"))
    # The calendar has one row per day of the replay, so this ordered window is small.
    ahead = Window.orderBy("day").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    calendar = days.select(
        "day", F.min(F.when(F.col("stops").isNull(), F.col("day"))).over(ahead).alias("load_day"),
        F.max("day").over(Window.orderBy("day").rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing)).alias("last_day"))
    scheduled = names.join(calendar.withColumnRenamed("day", "first_day"), "first_day", "left")
    load_day = F.when(F.col("status") == spec.PASS, F.col("load_day"))
    return scheduled.select("snapshot_name", "status", "total_rows", "distinct_teams", "null_issues",
                            "first_day", load_day.alias("load_day"), "last_day")


def replay_daily_loads(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                       prefix: str = SNAPSHOT_PREFIX, run_time: dt.time = RUN_TIME) -> DataFrame:
    """All fact rows the replayed daily runs append, each stamped with its run's load time."""
    schedule = replay_schedule(manifest, raw, competitions, prefix)
    loaded = schedule.filter(F.col("load_day").isNotNull()).select("snapshot_name", "load_day")
    rows = snapshot_rows(raw, loaded, "inner", prefix).withColumns({
        "SnapshotDate": name_date("snapshot_name", prefix),
        "ingested_at": _run_stamp(F.col("load_day"), run_time),
    })
    return conform(rows.drop("load_day"), spec.FACT_SCHEMA, spec.FACT_COLUMNS)


def replay_log(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
               prefix: str = SNAPSHOT_PREFIX, run_time: dt.time = RUN_TIME) -> DataFrame:
    """Every verdict row the replayed runs append: one per run in which a name was pending."""
    schedule = replay_schedule(manifest, raw, competitions, prefix)
    until = F.coalesce(F.col("load_day"), F.col("last_day"))
    runs = schedule.select("*", F.explode(F.sequence("first_day", until)).alias("run_day"))
    return runs.select("snapshot_name", "total_rows", "distinct_teams", "null_issues", "status",
                       _run_stamp(F.col("run_day"), run_time).alias("validated_at"))


def run_replay(spark: SparkSession, manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
               log_path: str, fact_path: str, prefix: str = SNAPSHOT_PREFIX) -> None:
    """Write the replayed log and fact into fresh stores."""
    append_log(replay_log(manifest, raw, competitions, prefix), log_path)
    append_fact(replay_daily_loads(manifest, raw, competitions, prefix), fact_path)
