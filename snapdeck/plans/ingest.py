"""Ingest: landed feed responses to checked raw snapshots.

Per (competition, day) the newest usable response is taken, flattened into one
row per team and checked with the ingest rules.  Passing snapshots replace
their earlier rows in the raw table; failing ones write nothing there, only
their violations; unusable responses go to a quarantine table with a reason.
The violations table also has a row without a rule for every snapshot that
passed, which takes the place of violations that an earlier run found.
A rerun on the same input leaves every table as it was.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import name_date
from snapdeck.operators.payloads import (
    FETCH_COLUMNS, chosen_responses, response_rows, response_table)
from snapdeck.operators.quality import DEFAULT_RULES, broken_rule_count, violations_from_summary
from snapdeck.session import work_folder
from snapdeck.sources.tables import (
    exists, overwrite_partitions, read_or_empty, restrict_to, stage, stage_counted)
from snapdeck.spec import SNAPSHOT_PREFIX, IngestRules

VIOLATION_SCHEMA = "snapshot_name string, position int, rule string, column_name string, snapshot_date date"
QUARANTINE_SCHEMA = (
    "fetch_id bigint, competition_id bigint, fetched_at timestamp_ntz, status_code int, "
    "reason string, snapshot_date date")


@dataclass
class IngestResult:
    """Rows written to the raw table, violations of failing snapshots, quarantined responses."""

    rows: DataFrame
    violations: DataFrame
    quarantined: DataFrame


def replace_snapshots(spark: SparkSession, rows: DataFrame, raw_path: str, work: str,
                      prefix: str = SNAPSHOT_PREFIX) -> None:
    """Replace whole snapshots in the raw table, which is partitioned by the date in their names.

    Only the day partitions holding a new snapshot are rewritten: their other
    snapshots are kept, the replaced ones dropped, the new rows added.  The new
    day content is staged first, then swapped in by dynamic partition overwrite.
    """
    new = rows.select(*spec.RAW_COLUMNS).withColumn(spec.RAW_PARTITION, name_date("snapshot_name", prefix))
    if exists(spark, raw_path):
        days = new.select(spec.RAW_PARTITION).distinct()
        names = new.select("snapshot_name").distinct()
        old = (restrict_to(spark.read.parquet(raw_path), spec.RAW_PARTITION, days)
               .join(names, "snapshot_name", "left_anti")
               .select(*spec.RAW_COLUMNS, spec.RAW_PARTITION))
        content = old.unionByName(new)
    else:
        content = new
    staged = stage(content, os.path.join(work, "raw_days"))
    overwrite_partitions(staged, raw_path, spec.RAW_PARTITION, ("snapshot_name", spec.TEAM))


def replace_by_key(spark: SparkSession, new: DataFrame, key: str, path: str, schema: str, staging: str) -> None:
    """Replace the stored rows of every ``key`` in ``new``; other rows of the same days stay."""
    if exists(spark, path):
        stored = read_or_empty(spark, path, schema).select(*new.columns)
        kept = restrict_to(stored, "snapshot_date", new.select("snapshot_date"))
        new = kept.join(new.select(key).distinct(), key, "left_anti").select(*new.columns).unionByName(new)
    staged, counts = stage_counted(new, staging)
    if counts["rows"]:
        overwrite_partitions(staged, path, "snapshot_date", (key,), small_rows=True)


def check_results(chosen: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Violations of the checked snapshots; a snapshot without any has one row with a NULL rule."""
    broken = violations_from_summary(chosen, rules, keep=("snapshot_date",))
    clean = (chosen.filter(F.col("snapshot_name").isNotNull()).select("snapshot_name", "snapshot_date")
             .join(broken.select("snapshot_name"), "snapshot_name", "left_anti"))
    return broken.unionByName(clean, allowMissingColumns=True)


def passing_filter(chosen: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Chosen responses of a known competition that break no ingest rule."""
    return chosen.filter(F.col("snapshot_name").isNotNull()
                         & (broken_rule_count(chosen, rules) == 0))


def ingest_payloads(spark: SparkSession, payloads: DataFrame, competitions: DataFrame,
                    raw_path: str, quarantine_path: str, violations_path: str,
                    rules: IngestRules = DEFAULT_RULES,
                    prefix: str = SNAPSHOT_PREFIX) -> IngestResult:
    """Flatten, check and write the newest usable response of every snapshot.

    Every body is parsed once: the compact response table (reason, entries,
    check counts) is staged, and quarantine, choice, violations and rows are
    all read from it.
    """
    work = work_folder(spark, "ingest")
    responses = stage(response_table(payloads, competitions, rules, prefix),
                      os.path.join(work, "responses"))
    errors = (responses.filter(F.col("reason").isNotNull())
              .select(*FETCH_COLUMNS, "reason").dropDuplicates(["fetch_id"]))
    replace_by_key(spark, errors, "fetch_id", quarantine_path, QUARANTINE_SCHEMA,
                   os.path.join(work, "quarantine"))
    chosen = stage(chosen_responses(payloads, competitions, rules, prefix, responses=responses),
                   os.path.join(work, "chosen"))
    replace_by_key(spark, check_results(chosen, rules), "snapshot_name", violations_path,
                   VIOLATION_SCHEMA, os.path.join(work, "violations"))
    rows, counts = stage_counted(response_rows(passing_filter(chosen, rules))
                                 .select(*spec.RAW_COLUMNS), os.path.join(work, "rows"))
    if counts["rows"]:
        replace_snapshots(spark, rows, raw_path, work, prefix)
    violations = read_or_empty(spark, violations_path, VIOLATION_SCHEMA).filter(F.col("rule").isNotNull())
    return IngestResult(rows, violations,
                        read_or_empty(spark, quarantine_path, QUARANTINE_SCHEMA))
