"""Snapshot discovery: which snapshots landed, when, and which days are missing.

The manifest lists every landing of a snapshot name, empty snapshots included.
Everything here is one aggregation of the manifest (one row per name) joined
with the small competitions table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck.functions.names import competition_code, has_prefix, name_date
from snapdeck.spec import SNAPSHOT_PREFIX


def competition_keys(competitions: DataFrame) -> DataFrame:
    """One row per competition code with its expected team count and season."""
    return (competitions
            .select(F.col("code").alias("competition_code"), "expected_teams", "season")
            .dropDuplicates(["competition_code"]))


def competitions_by_id(competitions: DataFrame) -> DataFrame:
    """One row per competition id with its code, expected team count and season."""
    return (competitions
            .select("competition_id", F.col("code").alias("competition_code"), "expected_teams",
                    "season")
            .dropDuplicates(["competition_id"]))


def named_snapshots(manifest: DataFrame, competitions: DataFrame,
                    prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """One row per distinct landed name with its code, name date and expected team count.

    Names without the prefix keep a NULL code and date, so they fail every check.
    """
    names = manifest.select("snapshot_name").distinct()
    named = names.select(
        "snapshot_name",
        competition_code("snapshot_name", prefix).alias("competition_code"),
        name_date("snapshot_name", prefix).alias("snapshot_date"),
    )
    keys = competition_keys(competitions).select(
        "competition_code", F.col("expected_teams").alias("expected"), F.lit(True).alias("known"))
    return (named.join(keys, "competition_code", "left")
                 .select("snapshot_name", "competition_code", "snapshot_date", "expected",
                         F.coalesce("known", F.lit(False)).alias("known")))


def snapshot_catalog(manifest: DataFrame, competitions: DataFrame,
                     prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every landed snapshot name with its competition, date and landing history."""
    landed = (manifest.filter(has_prefix("snapshot_name", prefix))
              .groupBy("snapshot_name")
              .agg(F.count(F.lit(1)).alias("landings"),
                   F.min("landed_at").alias("first_landed_at"),
                   F.max("landed_at").alias("last_landed_at")))
    keys = competition_keys(competitions).select("competition_code", F.lit(True).alias("known"))
    named = landed.select(
        "*",
        competition_code("snapshot_name", prefix).alias("competition_code"),
        name_date("snapshot_name", prefix).alias("snapshot_date"),
    )
    return (named.join(keys, "competition_code", "left")
                 .select("snapshot_name", "competition_code", "snapshot_date",
                         F.coalesce("known", F.lit(False)).alias("known"),
                         "landings", "first_landed_at", "last_landed_at"))


def invalid_snapshot_names(manifest: DataFrame, competitions: DataFrame,
                           prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Landed names a load must reject: an unreadable date, else an unknown competition."""
    cat = snapshot_catalog(manifest, competitions, prefix)
    reason = (F.when(F.col("snapshot_date").isNull(), F.lit("bad_date"))
               .when(~F.col("known"), F.lit("unknown_competition")))
    return (cat.select("snapshot_name", reason.alias("reason"))
               .filter(F.col("reason").isNotNull()))


def late_snapshot_landings(manifest: DataFrame, competitions: DataFrame,
                           max_delay_days: int = 1, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Names whose first landing came more than ``max_delay_days`` after their day."""
    cat = snapshot_catalog(manifest, competitions, prefix).filter(F.col("snapshot_date").isNotNull())
    delay = F.datediff(F.to_date("first_landed_at"), F.col("snapshot_date"))
    return (cat.select("snapshot_name", "snapshot_date", "first_landed_at",
                       delay.cast("int").alias("delay_days"))
               .filter(F.col("delay_days") > F.lit(max_delay_days)))


def latest_landed_date(manifest: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> Column:
    """Scalar subquery: the greatest valid name date among landed names."""
    return manifest.select(F.max(name_date("snapshot_name", prefix))).scalar()


def missing_snapshot_dates(manifest: DataFrame, competitions: DataFrame, as_of=None,
                           prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Scheduled days (opens up to closes or ``as_of``) on which a competition landed nothing.

    ``as_of`` defaults to the latest valid name date in the manifest.  The
    schedule is generated per competition with ``sequence`` (its length is the
    calendar, not the data), then anti-joined with the landed (code, date) pairs.
    """
    stop_at = F.lit(as_of).cast("date") if as_of is not None else latest_landed_date(manifest, prefix)
    comps = competitions.select(F.col("code").alias("competition_code"), "opens", "closes")
    last = F.least(F.col("closes"), stop_at)
    days = comps.select(
        "competition_code",
        F.explode(F.when(last >= F.col("opens"), F.sequence(F.col("opens"), last))
                   .otherwise(F.array().cast("array<date>"))).alias("missing_date"))
    landed = (manifest.select(competition_code("snapshot_name", prefix).alias("competition_code"),
                              name_date("snapshot_name", prefix).alias("missing_date"))
                      .filter(F.col("missing_date").isNotNull()))
    return days.join(landed, ["competition_code", "missing_date"], "left_anti").distinct()


def competition_freshness(fact: DataFrame, manifest: DataFrame,
                          prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per competition: latest loaded date and load time beside the latest landed snapshot.

    Competitions appear when the fact holds them or a landed name with a
    readable date names them; ``last_landed_at`` covers every landed name of
    the competition.
    """
    loaded = (fact.groupBy(competition_code("snapshot_name", prefix).alias("competition_code"))
                  .agg(F.max("SnapshotDate").alias("latest_date"),
                       F.max("ingested_at").alias("latest_ingested_at")))
    landed = (manifest.filter(has_prefix("snapshot_name", prefix))
                      .groupBy(competition_code("snapshot_name", prefix).alias("competition_code"))
                      .agg(F.max(name_date("snapshot_name", prefix)).alias("latest_landed_date"),
                           F.max("landed_at").alias("last_landed_at")))
    out = loaded.join(landed, "competition_code", "full_outer")
    return (out.filter(F.col("latest_date").isNotNull() | F.col("latest_landed_date").isNotNull())
               .select("competition_code", "latest_date", "latest_ingested_at",
                       "latest_landed_date", "last_landed_at"))


def pending_snapshots(manifest: DataFrame, log: DataFrame) -> DataFrame:
    """Landed names that no earlier run validated, whatever that verdict was."""
    landed = manifest.groupBy("snapshot_name").agg(F.max("landed_at").alias("last_landed_at"))
    logged = log.select("snapshot_name")
    return landed.join(logged, "snapshot_name", "left_anti")
