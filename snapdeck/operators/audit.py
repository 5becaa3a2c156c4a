"""Audits across tables: repeated loads, names spelled in several ways, how far each snapshot got, implausible values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code, name_date, snapshot_name
from snapdeck.operators.catalog import competitions_by_id
from snapdeck.operators.quality import snapshot_profiles, snapshot_rows
from snapdeck.spec import SNAPSHOT_PREFIX

COMPARED = (spec.TEAM, *spec.MEASURES, "SnapshotDate", "Season")


def row_fingerprint(columns: tuple[str, ...]) -> Column:
    """A 64-bit hash of a row; NULLs count in their own place, and NaN equals NaN."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c), F.col(c).isNull())])


def loads_per_snapshot(fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """How many loads appended each snapshot, and whether all of them hold the same rows.

    A load is reduced to its number of rows and the sums of both halves of their hashes,
    which don't depend on any order and count repeats.
    """
    rows = fact.select("snapshot_name", "ingested_at", row_fingerprint(COMPARED).alias("mark"))
    loads = rows.groupBy("snapshot_name", "ingested_at").agg(
        F.count("*").alias("rows"), F.sum(F.col("mark").bitwiseAND(2**32 - 1)).alias("low"),
        F.sum(F.shiftright("mark", 32)).alias("high"))
    whole = F.struct("rows", "low", "high")
    return loads.groupBy("snapshot_name").agg(
        F.count("*").alias("loads"), F.sum("rows").alias("fact_rows"), F.min("ingested_at").alias("first_loaded_at"),
        F.max("ingested_at").alias("last_loaded_at"), (F.min(whole) == F.max(whole)).alias("same_rows"),
    ).select("snapshot_name", competition_code("snapshot_name", prefix).alias("competition_code"), "loads", "fact_rows",
             "first_loaded_at", "last_loaded_at", "same_rows")


def name_key(name: str) -> Column:
    """What all spellings of a name share: its letters in lower case, with single spaces between words."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def team_name_variants(raw: DataFrame, fact: DataFrame, team_codes: DataFrame,
                       prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Names that are spelled in several ways over the three tables, with the spelling used most.

    The tables are united and counted by spelling first, so only one row per spelling is compared.
    """
    code = competition_code("snapshot_name", prefix).alias("competition_code")
    sources = {"raw_rows": raw.select(code, spec.TEAM), "fact_rows": fact.select(code, spec.TEAM),
               "map_rows": team_codes.select("competition_code", spec.TEAM)}
    tagged = reduce(DataFrame.unionAll, [rows.select("*", F.lit(name).alias("source")) for name, rows in sources.items()])
    spellings = (tagged.where(F.col(spec.TEAM).isNotNull()).groupBy("competition_code", spec.TEAM)
                 .agg(*[F.count_if(F.col("source") == name).alias(name) for name in sources]))
    rarity = -(F.col("raw_rows") + F.col("fact_rows"))
    names = (spellings.groupBy("competition_code", name_key(spec.TEAM).alias("name"))
             .agg(F.collect_list(F.struct(spec.TEAM, *sources)).alias("spellings"),
                  F.min(F.struct(rarity.alias("rarity"), spec.TEAM)).alias("best"))
             .where(F.size("spellings") > 1))
    return (names.select("competition_code", F.explode("spellings").alias("s"),
                         F.col(f"best.{spec.TEAM}").alias("suggested"))
            .select("competition_code", "s.*", "suggested"))


def snapshot_lifecycle(payloads: DataFrame, competitions: DataFrame, manifest: DataFrame, log: DataFrame,
                       fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every snapshot that was fetched, landed, checked or loaded, with the stage it reached.

    Each table gives rows of its own kind, and all are reduced by name at once; a chain of outer joins would
    shuffle every table again at each step.
    """
    fetched = (payloads.join(competitions_by_id(competitions), "competition_id")
               .select(snapshot_name("competition_code", "snapshot_date", prefix).alias("snapshot_name"), "fetched_at"))
    # The newest verdict counts; those without a time are the oldest, and a failure wins a tie.
    verdict = F.struct(F.col("validated_at").isNotNull().alias("dated"), "validated_at",
                       (F.col("status") == spec.FAIL).alias("failed"), "status")
    parts = [fetched, manifest.select("snapshot_name", "landed_at"), log.select("snapshot_name", verdict.alias("verdict")),
             fact.select("snapshot_name", "ingested_at")]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = events.groupBy("snapshot_name").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.min("landed_at").alias("first_landed_at"),
        F.min("ingested_at").alias("first_loaded_at"), F.max("verdict").alias("verdict"))
    stage = (F.when(F.col("first_loaded_at").isNotNull(), F.lit("loaded"))
             .when(F.col("verdict.status") == spec.FAIL, F.lit("failed"))
             .when(F.col("verdict.status") == spec.PASS, F.lit("passed"))
             .when(F.col("first_landed_at").isNotNull(), F.lit("landed")).otherwise(F.lit("fetched")))
    waited = F.timestamp_diff("MICROSECOND", F.col("first_landed_at"), F.col("first_loaded_at"))
    return found.select("snapshot_name", stage.alias("stage"), F.col("verdict.status").alias("status"), "first_fetched_at",
                        "first_landed_at", "first_loaded_at", (waited / 3.6e9).alias("hours_to_load"))


def implausible_standings(manifest: DataFrame, raw: DataFrame, competitions: DataFrame, tolerance: float = 0.001,
                          prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Standings of passing snapshots that contradict themselves or the team's snapshot before.

    ``ratio``: the win percentage isn't the share of wins.  ``wins`` and ``losses``: a running total fell.
    Each problem has the value found and the one expected.  The window runs over the dates of one team.
    """
    passed = (snapshot_profiles(manifest, raw, competitions, prefix).where(F.col("status") == spec.PASS)
              .select("snapshot_name"))
    rows = snapshot_rows(raw, passed, prefix=prefix)
    team = (Window.partitionBy(competition_code("snapshot_name", prefix), spec.TEAM)
            .orderBy(name_date("snapshot_name", prefix)))
    rows = rows.withColumn("before", F.lag(F.struct("snapshot_name", "Wins", "Losses")).over(team))
    share = F.try_divide(F.col("Wins"), F.col("Wins") + F.col("Losses"))

    def problem(name: str, wrong: Column, found: str, expected: Column, previous: Column) -> Column:
        return F.when(wrong, F.struct(F.lit(name).alias("problem"), F.col(found).alias("found"), expected.alias("expected"),
                                      previous.alias("previous_name")))

    previous = F.col("before.snapshot_name")
    problems = F.array_compact(F.array(
        problem("ratio", F.abs(F.col("WinPct") - share) > tolerance, "WinPct", share, F.lit(None).cast("string")),
        *[problem(c.lower(), F.col(c) < F.col(f"before.{c}"), c, F.col(f"before.{c}"), previous) for c in ("Wins", "Losses")]))
    return rows.select("snapshot_name", spec.TEAM, F.explode(problems).alias("p")).select("snapshot_name", spec.TEAM, "p.*")
