"""A dated history of every loaded standing, which later corrections extend and never erase."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import name_date
from snapdeck.functions.values import timestamp_value
from snapdeck.operators.quality import snapshot_profiles, snapshot_rows
from snapdeck.session import work_folder
from snapdeck.sources.tables import overwrite_partitions, read_or_empty, stage, stage_counted
from snapdeck.spec import SNAPSHOT_PREFIX

KEYS = ("snapshot_name", spec.TEAM)
VERSION_SCHEMA = ("snapshot_name string, Team string, version int, Wins double, Losses double, WinPct double, "
                  "valid_from timestamp_ntz, valid_to timestamp_ntz")
VERSION_COLUMNS = (*KEYS, "version", *spec.MEASURES, "valid_from", "valid_to")


def next_day(fact: DataFrame) -> Column:
    """One day after the latest load of the fact."""
    return fact.select(F.max("ingested_at") + F.expr("INTERVAL 1 DAY")).scalar()


def standings_versions(fact: DataFrame, raw: DataFrame, manifest: DataFrame, competitions: DataFrame, loaded_at=None,
                       earlier: DataFrame | None = None, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The versions of every team's standing in every loaded snapshot, with the time that each was valid.

    Loads give the first versions.  Where a snapshot passes the checks today, what raw says now follows
    at ``loaded_at`` (a day after the last load if not given), also that it no longer lists
    a team.  ``earlier`` is the history so far, whose versions keep their times.  Equal
    values in a row are one version, so nothing changes without a correction.
    """
    now = next_day(fact) if loaded_at is None else timestamp_value(loaded_at)
    loaded_names = fact.select("snapshot_name").distinct()
    landed = manifest.join(loaded_names, "snapshot_name", "left_semi")
    passed = (snapshot_profiles(landed, snapshot_rows(raw, loaded_names, prefix=prefix), competitions, prefix)
              .where(F.col("status") == spec.PASS).select("snapshot_name"))
    values = F.struct(*spec.MEASURES).alias("standing")
    known = [fact.groupBy(*KEYS, F.col("ingested_at").alias("at")).agg(F.max(F.struct(*spec.MEASURES)).alias("standing"))]
    if earlier is not None:
        known += [earlier.select(*KEYS, F.col("valid_from").alias("at"), values),
                  earlier.where("valid_to is not null")
                  .select(*KEYS, F.col("valid_to").alias("at"), F.lit(None).alias("standing"))]
    known = reduce(DataFrame.unionAll, known)
    current = snapshot_rows(raw, passed, prefix=prefix).select(*KEYS, now.alias("at"), values)
    # Teams of passing snapshots end now, unless raw still lists them.
    held = fact.select(*KEYS) if earlier is None else fact.select(*KEYS).unionAll(earlier.select(*KEYS))
    ends = snapshot_rows(held, passed, prefix=prefix).select(*KEYS, now.alias("at"), F.lit(None).alias("standing"))
    events = (known.withColumn("source", F.lit("known")).unionAll(current.withColumn("source", F.lit("raw")))
              .unionAll(ends.withColumn("source", F.lit("end")))
              .withColumn("listed", F.max(F.col("source") == "raw").over(Window.partitionBy(*KEYS)))
              .where((F.col("source") != "end") | ~F.col("listed")).drop("source", "listed"))

    # The end of a version comes before what begins at the same time.
    team = Window.partitionBy(*KEYS).orderBy("at", F.col("standing").isNotNull(), "standing")
    changed = (events.withColumn("first", F.row_number().over(team) == 1)
               .withColumn("before", F.lag("standing").over(team))
               .where(F.col("first") | ~F.col("standing").eqNullSafe(F.col("before"))))
    return (changed.withColumn("valid_to", F.lead("at").over(team))
            .withColumn("version", F.count("standing").over(team.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
            .where("standing is not null")
            .select(*KEYS, "version", "standing.*", F.col("at").alias("valid_from"), "valid_to"))


def record_versions(spark: SparkSession, fact: DataFrame, raw: DataFrame, manifest: DataFrame, competitions: DataFrame,
                    history_path: str, loaded_at=None, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Bring the stored history up to date; only days with a new version are written again."""
    stored = read_or_empty(spark, history_path, VERSION_SCHEMA, VERSION_COLUMNS)
    found = stage(standings_versions(fact, raw, manifest, competitions, loaded_at, stored, prefix)
                  .withColumn(spec.RAW_PARTITION, name_date("snapshot_name", prefix)), work_folder(spark, "versions"))
    new = found.select(*VERSION_COLUMNS).exceptAll(stored)
    days, counts = stage_counted(new.select(name_date("snapshot_name", prefix).alias("day")).distinct(),
                                 work_folder(spark, "version-days"))
    changed = found.join(days, F.col(spec.RAW_PARTITION).eqNullSafe(F.col("day")), "left_semi")
    if counts["rows"]:
        overwrite_partitions(changed, history_path, spec.RAW_PARTITION, KEYS)
    return read_or_empty(spark, history_path, VERSION_SCHEMA, VERSION_COLUMNS)
