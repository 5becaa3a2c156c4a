"""Taking back loads: the way out after a faulty load.

Every fact row loaded since a given time is withdrawn.  Days that are left without rows are loaded
again from today's raw snapshots, if those pass the checks.  A day is one date of one competition.

What the fact's date partitions are going to hold is stored in the run's record before the first of
them is replaced.  A run that stops halfway, even inside that write, is finished from the
record by the next one, so no withdrawn day is forgotten.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import snapshot_name
from snapdeck.functions.values import timestamp_value
from snapdeck.operators.quality import fact_keys, snapshot_profiles, snapshot_rows, stage_passed_snapshots
from snapdeck.plans.refresh import Run, missing_rows, open_runs
from snapdeck.sources.tables import append_log, overwrite_partitions, read_fact, read_log, read_or_empty, restrict_to
from snapdeck.spec import SNAPSHOT_PREFIX

DAY = ["competition_code", "SnapshotDate"]
DAY_SCHEMA = "competition_code string, SnapshotDate date, snapshot_name string, emptied boolean"


@dataclass
class RollBackResult:
    """The fact afterwards, the verdicts on rechecked snapshots, and the days left empty.

    An empty day has the status FAIL, or NULL if its snapshot never landed.
    """

    fact: DataFrame
    verdicts: DataFrame
    empty_days: DataFrame


def withdrawn_days(fact: DataFrame, since, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Days with rows loaded at or after ``since``, and whether no earlier row of theirs is left."""
    late = F.col("ingested_at") >= timestamp_value(since)
    days = fact_keys(fact.where(late), prefix)
    left = fact_keys(restrict_to(fact.where(~F.coalesce(late, F.lit(False))), "SnapshotDate", days.select("SnapshotDate")),
                     prefix).withColumn("left", F.lit(True))
    return days.join(left, DAY, "left").select(
        *DAY, snapshot_name("competition_code", "SnapshotDate", prefix).alias("snapshot_name"),
        F.col("left").isNull().alias("emptied"))


def replace_dates(spark: SparkSession, content: DataFrame, dates: DataFrame, fact_path: str) -> None:
    """Let the fact hold exactly ``content`` on ``dates``; other dates stay as they are."""
    if content.head(1):
        overwrite_partitions(content.select(*spec.FACT_COLUMNS), fact_path, "SnapshotDate", ("snapshot_name", spec.TEAM))
    # A partition without new rows isn't touched by that write, so it gets an empty table of its own.
    nothing = spark.createDataFrame([], spec.FACT_SCHEMA).drop("SnapshotDate")
    for (date,) in dates.join(content, "SnapshotDate", "left_anti").toLocalIterator():
        nothing.write.mode("overwrite").parquet(f"{fact_path}/SnapshotDate={date}")


def finish_run(spark: SparkSession, run: Run, since, manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
               log_path: str, fact_path: str, prefix: str) -> RollBackResult:
    """Take every step of a run that is still open."""
    fact = read_fact(spark, fact_path)
    days = run.decided("days", DAY_SCHEMA, lambda: withdrawn_days(fact, since, prefix))
    emptied = days.where("emptied").select("snapshot_name").distinct()

    def check() -> DataFrame:
        return (snapshot_profiles(manifest.join(emptied, "snapshot_name", "left_semi"),
                                  snapshot_rows(raw, emptied, prefix=prefix), competitions, prefix)
                .withColumn("validated_at", timestamp_value(run.loaded_at)))

    verdicts = run.decided("verdicts", spec.LOG_SCHEMA, check).select(*spec.LOG_COLUMNS)
    dates = days.select("SnapshotDate").distinct()

    def rows() -> DataFrame:
        late = F.col("ingested_at") >= timestamp_value(since)
        kept = restrict_to(fact.where(~F.coalesce(late, F.lit(False))), "SnapshotDate", dates)
        again = stage_passed_snapshots(manifest, raw, competitions, run.loaded_at, prefix, profiles=verdicts)
        return kept.select(*spec.FACT_COLUMNS).unionByName(again)

    content = run.decided("content", spec.FACT_SCHEMA, rows)
    replace_dates(spark, content, dates, fact_path)
    logged = read_log(spark, log_path).where(F.col("validated_at") == timestamp_value(run.loaded_at))
    new_verdicts = missing_rows(verdicts, logged, ["snapshot_name"])
    if new_verdicts.head(1):
        append_log(new_verdicts, log_path)
    run.mark("finished")
    empty = (days.where("emptied").join(verdicts.select("snapshot_name", "status"), "snapshot_name", "left")
             .where(~F.col("status").eqNullSafe(spec.PASS)).select(*DAY, "snapshot_name", "status"))
    return RollBackResult(read_fact(spark, fact_path), verdicts, empty)


def roll_back_loads(spark: SparkSession, manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                    log_path: str, fact_path: str, runs_path: str, since: dt.datetime, loaded_at: dt.datetime,
                    prefix: str = SNAPSHOT_PREFIX) -> RollBackResult:
    """Withdraw every fact row loaded at or after ``since`` and load the emptied days again.

    Days that keep rows of an earlier load aren't loaded again, nor are days that the fact never
    held.  Rechecked snapshots get a verdict in the log.  ``runs_path`` holds the record of every
    run.  If the run before stopped halfway, it is finished first, with its own times; if that
    run had the same ``since``, nothing is left to do after it.  Fact rows need a SnapshotDate, as all loaded rows have.
    """
    for run in open_runs(spark, runs_path, loaded_at):
        asked = run.decided("since", "since timestamp_ntz", lambda: spark.range(1).select(timestamp_value(since).alias("since")))
        asked_since = asked.first()["since"]
        result = finish_run(spark, run, asked_since, manifest, raw, competitions, log_path, fact_path, prefix)
        if asked_since == since:
            break
    return result
