"""Audits of the fact: torn or doubled dates, repeated keys, load batches, drift from raw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code
from snapdeck.operators.catalog import competition_keys
from snapdeck.spec import MEASURES, SNAPSHOT_PREFIX


def date_completeness(fact: DataFrame, competitions: DataFrame,
                      prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Per fact (competition, date): rows, distinct teams, distinct loads and expected teams."""
    per_date = (fact.groupBy(competition_code("snapshot_name", prefix).alias("competition_code"),
                             "SnapshotDate")
                    .agg(F.count(F.lit(1)).alias("fact_rows"),
                         F.count_distinct(spec.TEAM).alias("teams"),
                         F.count_distinct("ingested_at").alias("loads")))
    expected = competition_keys(competitions).select(
        "competition_code", F.col("expected_teams").cast("int").alias("expected"))
    return per_date.join(expected, "competition_code", "left")


def torn_fact_dates(fact: DataFrame, competitions: DataFrame,
                    prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Fact dates whose rows are incomplete, doubled, or of an unknown competition."""
    dates = date_completeness(fact, competitions, prefix)
    torn = (F.col("expected").isNull() | (F.col("teams") != F.col("expected"))
            | (F.col("fact_rows") != F.col("teams")))
    return dates.filter(torn).select("competition_code", "SnapshotDate", "fact_rows", "teams",
                                     "loads", "expected")


def fact_duplicate_keys(fact: DataFrame) -> DataFrame:
    """(snapshot, team) pairs stored more than once, and whether the copies agree."""
    agree = F.lit(True)
    for c in MEASURES:
        col = F.col(c)
        agree = agree & F.min(col).eqNullSafe(F.max(col)) & (
            (F.count(col) == 0) | (F.count(col) == F.count(F.lit(1))))
    return (fact.groupBy("snapshot_name", spec.TEAM)
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.count_distinct("ingested_at").alias("loads"),
                     agree.alias("same_values"))
                .filter(F.col("copies") > 1))


def load_batches(fact: DataFrame) -> DataFrame:
    """Each past load by its timestamp: rows, snapshots, dates and the span it appended."""
    return fact.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.count_distinct("snapshot_name").alias("snapshots"),
        F.count_distinct("SnapshotDate").alias("dates"),
        F.min("SnapshotDate").alias("first_date"),
        F.max("SnapshotDate").alias("last_date"))


def fact_vs_raw_differences(fact: DataFrame, raw: DataFrame) -> DataFrame:
    """Loaded standings that differ from the current raw snapshot (NULL = NULL, NaN = NaN)."""
    keys = ["snapshot_name", spec.TEAM]
    loaded = fact.select(*keys, *[F.col(c).alias(f"fact_{c}") for c in MEASURES]).distinct()
    current = raw.select(*keys, *[F.col(c).alias(f"raw_{c}") for c in MEASURES],
                         F.lit(True).alias("matched"))
    joined = loaded.join(current, keys, "left")
    same = F.col("matched").isNotNull()
    for c in MEASURES:
        same = same & F.col(f"fact_{c}").eqNullSafe(F.col(f"raw_{c}"))
    return (joined.filter(~same)
                  .select(*keys,
                          F.col("fact_Wins").alias("fact_wins"), F.col("raw_Wins").alias("raw_wins"),
                          F.col("fact_Losses").alias("fact_losses"),
                          F.col("raw_Losses").alias("raw_losses"),
                          F.col("fact_WinPct").alias("fact_winpct"),
                          F.col("raw_WinPct").alias("raw_winpct"))
                  .distinct())
