"""A running view of each competition's latest landed snapshot.

The manifest is read as a stream; a stateful aggregation per competition keeps
the greatest name date, the greatest landing time and the landing count.  Late
landings of old dates are counted but cannot lower either maximum.  State and
source offsets live in the checkpoint, so a restart never counts a landing
twice; each micro-batch replaces the whole (small, one row per competition)
result table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code, has_prefix, name_date
from snapdeck.spec import SNAPSHOT_PREFIX
from snapdeck.streaming.sources import read_stream


def freshness_aggregate(landings: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per competition: greatest valid name date, greatest landing time, landings counted."""
    named = (landings.filter(has_prefix("snapshot_name", prefix))
             .select(competition_code("snapshot_name", prefix).alias("competition_code"),
                     name_date("snapshot_name", prefix).alias("snapshot_date"), "landed_at")
             .filter(F.col("snapshot_date").isNotNull()))
    return named.groupBy("competition_code").agg(
        F.max("snapshot_date").alias("latest_landed_date"),
        F.max("landed_at").alias("last_landed_at"),
        F.count(F.lit(1)).alias("landings"))


def run_competition_freshness(spark: SparkSession, root: str, output_path: str,
                              checkpoint: str, manifest_table: str = "snapshot_manifest",
                              max_files_per_trigger: int | None = None,
                              available_now: bool = True, prefix: str = SNAPSHOT_PREFIX):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    landings = read_stream(spark, root, manifest_table, spec.MANIFEST_SCHEMA,
                           max_files_per_trigger)

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)

    writer = (freshness_aggregate(landings, prefix).writeStream
              .outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
