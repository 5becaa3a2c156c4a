"""Loading checked snapshots into the fact, with the validation log beside it.

Two loaders exist:

* ``load_full`` revalidates every landed snapshot, replaces the log with the
  verdicts, and appends unloaded passing snapshots only if nothing failed;
* ``load_incremental`` checks only snapshots the fact does not hold yet,
  appends their verdicts to the log, and stops only on a first-time failure,
  so a snapshot that keeps failing cannot block later days.

Both decide what is loaded from the fact, never from the log alone, so a run
stopped between the log and the fact write is completed by the next run, and
running twice appends nothing the second time.  A date already in the fact for
a competition is never reloaded, even if its raw snapshot changed since.

Each job evaluates its plan a fixed number of times however many snapshots
there are: verdicts are profiled in one grouped aggregation and staged once
(a written table that cuts lineage), the gate reads the staged verdicts, and
the fact rows are appended in one write whose row count is observed in flight.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code, name_date
from snapdeck.functions.values import timestamp_value
from snapdeck.operators.catalog import named_snapshots
from snapdeck.operators.quality import (
    DEFAULT_RULES, fact_keys, profile_columns, snapshot_profiles, snapshot_rows,
    snapshot_summary, stage_passed_snapshots)
from snapdeck.session import work_folder
from snapdeck.sources.tables import (
    append_fact, append_log, overwrite_log, read_fact, read_log, restrict_to, stage_counted)
from snapdeck.spec import SNAPSHOT_PREFIX


class GateClosed(RuntimeError):
    """A load stopped before writing the fact because snapshots failed validation."""

    def __init__(self, failed: int, verdicts: DataFrame):
        super().__init__(f"load stopped: {failed} snapshot(s) failed validation")
        self.failed = failed
        self.verdicts = verdicts


@dataclass
class LoadResult:
    """What a load run did: its verdicts, the rows it appended and whether the gate opened."""

    verdicts: DataFrame
    appended: int
    checked: int
    failed: int
    gate_open: bool


def _stamp(loaded_at):
    return timestamp_value(loaded_at)


def _append_passed(spark: SparkSession, verdicts: DataFrame, manifest: DataFrame, raw: DataFrame,
                   competitions: DataFrame, fact_path: str, loaded_at, prefix: str) -> int:
    """Append rows of passing snapshots whose (competition, date) the fact lacks.

    The pending pairs are resolved on snapshot names first (a small table),
    reading only the fact partitions of the passing dates, so an empty load is
    skipped without scanning raw rows; the append counts its rows while writing.
    """
    fact = read_fact(spark, fact_path)
    passed = (verdicts.filter(F.col("status") == spec.PASS)
              .select("snapshot_name",
                      competition_code("snapshot_name", prefix).alias("competition_code"),
                      name_date("snapshot_name", prefix).alias("SnapshotDate")))
    loaded = fact_keys(restrict_to(fact, "SnapshotDate", passed.select("SnapshotDate")), prefix)
    new_names = passed.join(loaded, ["competition_code", "SnapshotDate"],
                            "left_anti").select("snapshot_name", F.lit(spec.PASS).alias("status"))
    new_names, counts = stage_counted(new_names, work_folder(spark, "load-new-names"))
    if counts["rows"] == 0:
        return 0
    rows = stage_passed_snapshots(manifest, raw, competitions, _stamp(loaded_at), prefix,
                                  profiles=new_names)
    return append_fact(rows, fact_path)


def load_full(spark: SparkSession, manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
              log_path: str, fact_path: str, loaded_at, on_failure: str = "abort",
              prefix: str = SNAPSHOT_PREFIX) -> LoadResult:
    """Revalidate every landed snapshot, replace the log, then load if nothing failed.

    ``on_failure="skip"`` loads the passing snapshots even when others failed.
    Raises ``GateClosed`` (after the log is written) when the gate stays shut.
    """
    verdicts = (snapshot_profiles(manifest, raw, competitions, prefix)
                .withColumn("validated_at", _stamp(loaded_at)))
    overwrite_log(verdicts, log_path)
    log = read_log(spark, log_path)
    counts = log.agg(F.count(F.lit(1)).alias("checked"),
                     F.count_if(F.col("status") == spec.FAIL).alias("failed")).first()
    checked, failed = int(counts["checked"]), int(counts["failed"])
    if checked == 0:
        return LoadResult(log, 0, 0, 0, True)
    if failed and on_failure == "abort":
        raise GateClosed(failed, log)
    appended = _append_passed(spark, log, manifest, raw, competitions, fact_path, loaded_at, prefix)
    return LoadResult(log, appended, checked, failed, failed == 0)


def pending_names(manifest: DataFrame, competitions: DataFrame, fact: DataFrame,
                  prior_log: DataFrame, retry_unloaded: bool = True,
                  prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Landed names an incremental run must check.

    By default: names whose (competition, date) the fact lacks; a name without a
    readable date is always pending.  With ``retry_unloaded=False``: names the
    log has never seen, whatever their verdict was.
    """
    names = named_snapshots(manifest, competitions, prefix)
    if retry_unloaded:
        keys = (fact_keys(restrict_to(fact, "SnapshotDate", names.select("snapshot_date")), prefix)
                .withColumnRenamed("SnapshotDate", "snapshot_date"))
        return names.join(keys, ["competition_code", "snapshot_date"], "left_anti")
    return names.join(prior_log.select("snapshot_name"), "snapshot_name", "left_anti")


def incremental_verdicts(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                         fact: DataFrame, prior_log: DataFrame, loaded_at,
                         retry_unloaded: bool = True, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Verdicts of the pending snapshots, each flagged when it is a first-time failure.

    Only raw rows of pending snapshots are profiled (a semi-join on names).
    """
    pending = pending_names(manifest, competitions, fact, prior_log, retry_unloaded, prefix)
    raw_pending = snapshot_rows(raw, pending.select("snapshot_name"), prefix=prefix)
    summary = snapshot_summary(raw_pending, DEFAULT_RULES)
    joined = pending.join(summary, "snapshot_name", "left")
    zero = [c for c in summary.columns if c != "snapshot_name"]
    profiles = profile_columns(joined.fillna(0, subset=zero))
    failed_before = (prior_log.filter(F.col("status") == spec.FAIL)
                     .select("snapshot_name", F.lit(True).alias("failed_before")).distinct())
    return (profiles.join(failed_before, "snapshot_name", "left")
            .withColumn("validated_at", _stamp(loaded_at))
            .withColumn("first_failure", (F.col("status") == spec.FAIL)
                        & F.col("failed_before").isNull())
            .drop("failed_before"))


def load_incremental(spark: SparkSession, manifest: DataFrame, raw: DataFrame,
                     competitions: DataFrame, log_path: str, fact_path: str, loaded_at,
                     retry_unloaded: bool = True, on_failure: str = "abort",
                     prefix: str = SNAPSHOT_PREFIX) -> LoadResult:
    """Check pending snapshots, append their verdicts, and load the passing ones.

    The run raises ``GateClosed`` (after appending the verdicts, before any
    fact write) when a pending snapshot fails for the first time; snapshots that
    failed before and fail again are skipped.  ``on_failure="skip"`` never stops.
    """
    fact = read_fact(spark, fact_path)
    prior_log = read_log(spark, log_path)
    verdicts = incremental_verdicts(manifest, raw, competitions, fact, prior_log, loaded_at,
                                    retry_unloaded, prefix)
    staged, counts = stage_counted(
        verdicts, os.path.join(work_folder(spark, "incremental"), "verdicts"),
        failed=F.col("status") == spec.FAIL, first=F.col("first_failure"))
    checked, failed, first = counts["rows"], counts["failed"], counts["first"]
    log_rows = staged.select(*spec.LOG_COLUMNS)
    if checked == 0:
        return LoadResult(log_rows, 0, 0, 0, True)
    append_log(log_rows, log_path)
    if first and on_failure == "abort":
        raise GateClosed(first, log_rows)
    appended = _append_passed(spark, log_rows, manifest, raw, competitions, fact_path, loaded_at,
                              prefix)
    return LoadResult(log_rows, appended, checked, failed, first == 0)
