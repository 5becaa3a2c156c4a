"""Continuous incremental load driven by manifest landings.

Each micro-batch runs the incremental load on the names that landed in it:
names whose (competition, date) the fact already holds are skipped, the rest
are profiled, every verdict is appended to the log, and passing snapshots are
appended to the fact.  Failures never stop the stream; a failing snapshot that
lands again after repair is checked again.  Because "already loaded" is read
from the fact, a replayed batch after a restart loads nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapdeck import spec
from snapdeck.plans.load import load_incremental
from snapdeck.spec import SNAPSHOT_PREFIX
from snapdeck.streaming.sources import read_stream


def run_stream_load(spark: SparkSession, root: str, raw: DataFrame, competitions: DataFrame,
                    log_path: str, fact_path: str, checkpoint: str,
                    manifest_table: str = "snapshot_manifest",
                    max_files_per_trigger: int | None = None, available_now: bool = True,
                    prefix: str = SNAPSHOT_PREFIX):
    """Start (or resume) the load stream over manifest landings."""
    landings = read_stream(spark, root, manifest_table, spec.MANIFEST_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, epoch_id: int) -> None:
        loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        load_incremental(spark, batch, raw, competitions, log_path, fact_path, loaded_at,
                         retry_unloaded=True, on_failure="skip", prefix=prefix)

    writer = (landings.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
