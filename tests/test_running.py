"""Running totals across slices agree with a plain ordered sum, even for one huge group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from snapdeck.operators import report as RP
from tests.builders import fact, ts


def test_positions_share_ties(spark):
    name = "raw_standings_lg_20260501"
    f = fact(spark, [(name, t, 1.0, 1.0, p, ts("2026-05-01").date(), 2026, ts("2026-05-02 06:00:00"))
                     for t, p in [("A", 0.7), ("B", 0.9), ("C", 0.7), ("D", None), ("E", 0.1)]])
    got = {r["Team"]: (r["position"], r["teams"]) for r in RP.standings_positions(f).collect()}
    assert got == {"B": (1, 4), "A": (2, 4), "C": (2, 4), "E": (4, 4)}


def test_positions_over_a_derived_fact_without_adaptive_execution(spark):
    saved = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        ids = spark.range(400)
        f = ids.select(
            F.when(F.col("id") < 300, F.lit("raw_standings_hot_20260501"))
             .otherwise(F.lit("raw_standings_cold_20260501")).alias("snapshot_name"),
            F.concat(F.lit("T"), F.col("id").cast("string")).alias("Team"),
            F.lit(1.0).alias("Wins"), F.lit(1.0).alias("Losses"),
            ((F.col("id") % 7) / 7.0).alias("WinPct"),
            F.lit("2026-05-01").cast("date").alias("SnapshotDate"), F.lit(2026).cast("long").alias("Season"),
            F.lit("2026-05-02 06:00:00").cast("timestamp_ntz").alias("ingested_at"))
        got = RP.standings_positions(f).filter("competition_code = 'hot'")
        rows = [(r["Team"], r["position"], r["teams"]) for r in got.collect()]
        by_team = {t: p for t, p, _ in rows}
        assert {n for _, _, n in rows} == {300}
        # Ids 0..299: 42 teams have the best value (id % 7 == 6), 43 the worst (id % 7 == 0).
        assert sum(1 for p in by_team.values() if p == 1) == 42
        assert by_team["T0"] == 300 - 43 + 1
        assert by_team["T5"] == 42 + 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", saved)
