"""Continuous ingest of landed feed responses.

Every response is flattened and checked on its own as it arrives.  For each
snapshot the raw table keeps the rows of the newest passing response (greatest
fetch time, then fetch id); a failing or unusable response never replaces
rows and goes to quarantine, and a late response older than the one kept
changes nothing.  The version kept per snapshot is a small table partitioned
by day, updated in the same micro-batch after the raw rows, so a replayed
batch finds the same decisions and rewrites the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.operators.payloads import FETCH_COLUMNS, choose_latest, response_rows, response_table
from snapdeck.operators.quality import DEFAULT_RULES, broken_rule_count
from snapdeck.plans.ingest import replace_snapshots
from snapdeck.session import work_folder
from snapdeck.sources.tables import exists, overwrite_partitions, restrict_to, stage, stage_counted
from snapdeck.spec import SNAPSHOT_PREFIX, IngestRules
from snapdeck.streaming.sources import read_stream

KEPT_SCHEMA = "competition_id bigint, snapshot_date date, fetched_at timestamp_ntz, fetch_id bigint"


def ingest_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, competitions: DataFrame,
                 raw_path: str, kept_path: str, quarantine_path: str,
                 rules: IngestRules = DEFAULT_RULES, prefix: str = SNAPSHOT_PREFIX) -> None:
    """Process one micro-batch of responses (each body parsed once, then staged)."""
    work = work_folder(spark, f"stream-ingest-{epoch_id}")
    responses = stage(response_table(batch, competitions, rules, prefix),
                      os.path.join(work, "responses"))
    broken = broken_rule_count(responses, rules)
    usable_row = F.col("reason").isNull()
    passes = usable_row & F.col("snapshot_name").isNotNull() & (broken == 0)
    quarantine = (responses.filter(~passes)
                  .select(*FETCH_COLUMNS,
                          F.coalesce("reason", F.lit("failed_checks")).alias("reason"))
                  .dropDuplicates(["fetch_id"])
                  .withColumn("epoch", F.lit(epoch_id)))
    overwrite_partitions(quarantine, quarantine_path, "epoch", ("fetch_id",), small_rows=True)

    best = choose_latest(responses.filter(passes))
    if exists(spark, kept_path):
        batch_days = responses.select("snapshot_date").distinct()
        kept = restrict_to(spark.read.parquet(kept_path), "snapshot_date", batch_days).select(
            "competition_id", "snapshot_date",
            F.struct("fetched_at", "fetch_id").alias("kept"))
        newer = (best.join(kept, ["competition_id", "snapshot_date"], "left")
                     .filter(F.col("kept").isNull()
                             | (F.struct("fetched_at", "fetch_id") > F.col("kept")))
                     .drop("kept"))
    else:
        newer = best
    newer, counts = stage_counted(newer, os.path.join(work, "newer"))
    if counts["rows"] == 0:
        return
    rows = response_rows(newer).select(*spec.RAW_COLUMNS)
    replace_snapshots(spark, rows, raw_path, work, prefix)
    versions = newer.select("competition_id", "snapshot_date", "fetched_at", "fetch_id")
    if exists(spark, kept_path):
        days = versions.select("snapshot_date").distinct()
        old = (restrict_to(spark.read.parquet(kept_path), "snapshot_date", days)
               .join(versions.select("competition_id", "snapshot_date"),
                     ["competition_id", "snapshot_date"], "left_anti")
               .select(*versions.columns))
        content = old.unionByName(versions)
    else:
        content = versions
    content = stage(content, os.path.join(work, "kept"))
    overwrite_partitions(content, kept_path, "snapshot_date", ("competition_id",),
                         small_rows=True)


def run_stream_ingest(spark: SparkSession, root: str, competitions: DataFrame, raw_path: str,
                      kept_path: str, quarantine_path: str, checkpoint: str,
                      payload_table: str = "standings_payloads",
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      rules: IngestRules = DEFAULT_RULES, prefix: str = SNAPSHOT_PREFIX):
    """Start (or resume) the ingest stream over landed responses."""
    responses = read_stream(spark, root, payload_table, spec.PAYLOAD_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        ingest_batch(spark, batch, epoch_id, competitions, raw_path, kept_path, quarantine_path,
                     rules, prefix)

    writer = (responses.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
