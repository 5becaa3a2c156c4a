"""Repair of torn fact dates from the current raw snapshot.

A (competition, date) of the fact is torn when its distinct team count is not
the expected count or a team has more than one row.  It is repaired when the
raw snapshot of that name passes the load profile: all its fact rows are
replaced by the raw rows in one write of the affected date partitions.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code, snapshot_name
from snapdeck.operators.history import date_completeness
from snapdeck.operators.quality import snapshot_profiles, snapshot_rows, stage_passed_snapshots
from snapdeck.session import work_folder
from snapdeck.sources.tables import (
    overwrite_partitions, read_fact, restrict_to, stage, stage_counted)
from snapdeck.spec import SNAPSHOT_PREFIX


@dataclass
class RepairResult:
    replacements: DataFrame
    unrepaired: DataFrame


def torn_dates(fact: DataFrame, competitions: DataFrame, prefix: str = SNAPSHOT_PREFIX
               ) -> DataFrame:
    """Fact (competition, date) pairs with missing or repeated teams, with their snapshot name."""
    dates = date_completeness(fact, competitions, prefix)
    torn = (F.col("teams") != F.col("expected")) | (F.col("fact_rows") != F.col("teams"))
    return (dates.filter(F.coalesce(torn, F.lit(False)))
                 .select("competition_code", "SnapshotDate",
                         snapshot_name("competition_code", "SnapshotDate", prefix)
                         .alias("snapshot_name")))


def repair_rows(manifest: DataFrame, raw: DataFrame, competitions: DataFrame, fact: DataFrame,
                loaded_at, prefix: str = SNAPSHOT_PREFIX) -> tuple[DataFrame, DataFrame]:
    """Replacement rows for repairable torn dates, and the torn dates left as they are."""
    torn = torn_dates(fact, competitions, prefix)
    return _repair_from(manifest, raw, competitions, torn, loaded_at, prefix)


def _repair_from(manifest: DataFrame, raw: DataFrame, competitions: DataFrame, torn: DataFrame,
                 loaded_at, prefix: str) -> tuple[DataFrame, DataFrame]:
    """Replacement rows and unrepaired dates for the given torn dates.

    Only the raw rows of the torn snapshots are profiled (a semi-join on their
    names), not the whole raw table.
    """
    names = torn.select("snapshot_name")
    wanted = manifest.join(names, "snapshot_name", "left_semi")
    raw_wanted = snapshot_rows(raw, names, prefix=prefix)
    profiles = snapshot_profiles(wanted, raw_wanted, competitions, prefix)
    passed = profiles.filter(F.col("status") == spec.PASS).select("snapshot_name", "status")
    replacements = stage_passed_snapshots(wanted, raw_wanted, competitions, loaded_at, prefix,
                                          profiles=passed)
    unrepaired = torn.join(passed, "snapshot_name", "left_anti")
    return replacements, unrepaired


def repair_torn_fact_dates(spark: SparkSession, manifest: DataFrame, raw: DataFrame,
                           competitions: DataFrame, fact_path: str, loaded_at,
                           prefix: str = SNAPSHOT_PREFIX) -> RepairResult:
    """Replace the rows of every repairable torn date; report the others."""
    work = work_folder(spark, "repair")
    fact = read_fact(spark, fact_path)
    torn = stage(torn_dates(fact, competitions, prefix), os.path.join(work, "torn"))
    replacements, unrepaired = _repair_from(manifest, raw, competitions, torn, loaded_at, prefix)
    replacements, counts = stage_counted(replacements, os.path.join(work, "replacements"))
    unrepaired = stage(unrepaired, os.path.join(work, "unrepaired"))
    if counts["rows"]:
        keys = replacements.select(
            competition_code("snapshot_name", prefix).alias("competition_code"),
            "SnapshotDate").distinct()
        days = keys.select("SnapshotDate").distinct()
        kept = (restrict_to(fact, "SnapshotDate", days)
                    .withColumn("competition_code", competition_code("snapshot_name", prefix))
                    .join(keys, ["competition_code", "SnapshotDate"], "left_anti")
                    .select(*spec.FACT_COLUMNS))
        content = stage(kept.unionByName(replacements), os.path.join(work, "fact_days"))
        overwrite_partitions(content.select(*spec.FACT_COLUMNS), fact_path, "SnapshotDate",
                             ("snapshot_name", spec.TEAM))
    return RepairResult(replacements, unrepaired)
