"""The daily refresh: landed responses to the fact and views that the report reads, in one job.

The job writes several tables, and it can stop between any two of them.  So every run keeps a
record: what a step is going to write is stored there first, as a folder that counts once it is
complete.  The next run finishes an unfinished one before its own work.  It takes the stored
decisions instead of making new ones from half-written tables, and adds only the rows that aren't
there yet.  So nothing is lost and nothing is written twice, also where a write itself was torn.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.values import timestamp_value
from snapdeck.operators.quality import stage_passed_snapshots
from snapdeck.plans.ingest import ingest_payloads
from snapdeck.plans.load import GateClosed, incremental_verdicts
from snapdeck.plans.serving import publish_serving_views
from snapdeck.sources.tables import (
    append_fact, append_log, exists, read_fact, read_log, read_or_empty, read_raw, restrict_to)
from snapdeck.sources.versions import child_folders, is_complete
from snapdeck.spec import SNAPSHOT_PREFIX

STAMP = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class Stores:
    """Where the refreshed tables lie; ``runs`` holds the record of every run."""

    raw: str
    manifest: str
    log: str
    fact: str
    quarantine: str
    violations: str
    runs: str

    @classmethod
    def below(cls, root: str) -> Stores:
        return cls(*(f"{root}/{name}" for name in cls.__dataclass_fields__))


class Run:
    """The record of one run: its load time and what its steps have decided."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.loaded_at = dt.datetime.strptime(path.rsplit("_", 1)[1], STAMP)

    def decided(self, step: str, schema: str, decide: Callable[[], DataFrame]) -> DataFrame:
        """What ``step`` writes: as an earlier attempt stored it, else as ``decide`` says now."""
        path = f"{self.path}/{step}"
        if not is_complete(self.spark, path):
            decide().write.mode("overwrite").parquet(path)
        return read_or_empty(self.spark, path, schema)

    def mark(self, step: str) -> None:
        """Record a step that writes nothing."""
        self.decided(step, "id bigint", lambda: self.spark.range(0))

    @property
    def finished(self) -> bool:
        return is_complete(self.spark, f"{self.path}/finished")


def open_runs(spark: SparkSession, path: str, loaded_at: dt.datetime) -> list[Run]:
    """The last run if it didn't finish, then a new one."""
    names = [name for name in child_folders(spark, path) if name.startswith("run-")]
    number = int(names[-1].split("-")[1].split("_")[0]) + 1 if names else 1
    last = [run for name in names[-1:] if not (run := Run(spark, f"{path}/{name}")).finished]
    return [*last, Run(spark, f"{path}/run-{number:08d}_{loaded_at.strftime(STAMP)}")]


def missing_rows(rows: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Those of a run's rows that an earlier attempt has not stored."""
    return rows.join(stored.select(*keys), keys, "left_anti").select(*rows.columns)


def finish_run(spark: SparkSession, run: Run, payloads: DataFrame, competitions: DataFrame, stores: Stores,
               stop_on_failure: bool, prefix: str) -> DataFrame:
    """Take every step of a run that is still open; returns the rows that the run adds to the fact."""
    stamp = timestamp_value(run.loaded_at)
    run.mark("started")

    def ingest() -> DataFrame:
        rows = ingest_payloads(spark, payloads, competitions, stores.raw, stores.quarantine, stores.violations,
                               prefix=prefix).rows
        return rows.select("snapshot_name", stamp.alias("landed_at")).distinct()

    landed = run.decided("landed", spec.MANIFEST_SCHEMA, ingest)
    manifest = read_or_empty(spark, stores.manifest, spec.MANIFEST_SCHEMA)
    missing_rows(landed, manifest, ["snapshot_name", "landed_at"]).write.mode("append").parquet(stores.manifest)

    def check() -> DataFrame:
        return incremental_verdicts(
            read_or_empty(spark, stores.manifest, spec.MANIFEST_SCHEMA), read_raw(spark, stores.raw), competitions,
            read_fact(spark, stores.fact), read_log(spark, stores.log), run.loaded_at, prefix=prefix)

    verdicts = run.decided("verdicts", f"{spec.LOG_SCHEMA}, first_failure boolean", check)
    logged = read_log(spark, stores.log).where(F.col("validated_at") == stamp)
    new_verdicts = missing_rows(verdicts.select(*spec.LOG_COLUMNS), logged, ["snapshot_name"])
    if new_verdicts.head(1) or not exists(spark, stores.log):
        append_log(new_verdicts, stores.log)
    if stop_on_failure and (failed := verdicts.where("first_failure").count()):
        run.mark("finished")
        raise GateClosed(failed, verdicts.select(*spec.LOG_COLUMNS))

    def load() -> DataFrame:
        return stage_passed_snapshots(landed, read_raw(spark, stores.raw), competitions, run.loaded_at, prefix,
                                      profiles=verdicts)

    rows = run.decided("rows", spec.FACT_SCHEMA, load)
    loaded = (restrict_to(read_fact(spark, stores.fact), "SnapshotDate", rows.select("SnapshotDate"))
              .where(F.col("ingested_at") == stamp))
    new_rows = missing_rows(rows, loaded, ["snapshot_name", spec.TEAM])
    if new_rows.head(1):
        append_fact(new_rows, stores.fact)
    if exists(spark, stores.fact):
        publish_serving_views(spark, stores.fact, stores.log)
    run.mark("finished")
    return rows


def refresh_standings(spark: SparkSession, payloads: DataFrame, competitions: DataFrame, stores: Stores,
                      loaded_at: dt.datetime, stop_on_failure: bool = False,
                      prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Ingest responses, check what the fact lacks, load what passes, and publish the report's views.

    Passing snapshots replace their raw rows and count as landed.  Then every landed name whose
    competition and date the fact doesn't hold is profiled, its verdict logged, and its rows appended if
    it passes.  Names that fail are skipped; with ``stop_on_failure`` a first-time failure
    raises ``GateClosed`` before the fact is written.  Unusable responses go to quarantine.

    If the run before stopped halfway, it is finished first, with its own load time.
    Returns the rows added to the fact.
    """
    added = None
    for run in open_runs(spark, stores.runs, loaded_at):
        rows = finish_run(spark, run, payloads, competitions, stores, stop_on_failure, prefix)
        added = rows if added is None else added.unionByName(rows)
    return added
