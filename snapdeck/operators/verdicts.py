"""The validation log: current verdicts, failures awaiting repair, stale verdicts.

The log is written by two loader versions (one leaves ``validated_at`` NULL)
and by retries, so it holds several rows per snapshot.  The current verdict is
the newest one: NULL ``validated_at`` is older than any time, and among rows of
the same time a failure wins over a pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.operators.quality import snapshot_profiles
from snapdeck.spec import SNAPSHOT_PREFIX

_VERDICT_FIELDS = ("total_rows", "distinct_teams", "null_issues", "status", "validated_at")


def _newest_verdict(log: DataFrame) -> DataFrame:
    """One aggregation per name: the newest row, the row count and the failure history."""
    ts = F.col("validated_at")
    newest = F.max(F.struct(
        ts.isNotNull().alias("dated"),
        ts.alias("at"),
        (F.col("status") == spec.FAIL).alias("failed"),
        *[F.col(c) for c in _VERDICT_FIELDS],
    ))
    failing = F.col("status") == spec.FAIL
    return log.groupBy("snapshot_name").agg(
        newest.alias("newest"),
        F.count(F.lit(1)).alias("checks"),
        F.count_if(failing).alias("fail_checks"),
        F.min(F.when(failing, ts)).alias("first_failed_at"),
    )


def current_verdicts(log: DataFrame) -> DataFrame:
    """The newest verdict per snapshot and how many log rows the snapshot has."""
    v = _newest_verdict(log)
    return v.select("snapshot_name", *[F.col(f"newest.{c}").alias(c) for c in _VERDICT_FIELDS],
                    "checks")


def failed_snapshots(log: DataFrame) -> DataFrame:
    """Snapshots whose current verdict is a failure, with their failure history."""
    v = _newest_verdict(log).filter(F.col("newest.status") == spec.FAIL)
    return v.select("snapshot_name",
                    *[F.col(f"newest.{c}").alias(c) for c in ("total_rows", "distinct_teams",
                                                               "null_issues")],
                    "fail_checks", "first_failed_at")


def stale_verdicts(log: DataFrame, manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                   prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Snapshots whose current logged verdict differs from a fresh profile of raw."""
    logged = current_verdicts(log).select(
        "snapshot_name",
        F.col("status").alias("logged_status"),
        F.col("total_rows").alias("logged_total_rows"),
        F.col("distinct_teams").alias("logged_distinct_teams"),
        F.col("null_issues").alias("logged_null_issues"),
        F.lit(True).alias("in_log"))
    fresh = snapshot_profiles(manifest, raw, competitions, prefix).select(
        "snapshot_name",
        F.col("status").alias("profile_status"),
        F.col("total_rows").alias("profile_total_rows"),
        F.col("distinct_teams").alias("profile_distinct_teams"),
        F.col("null_issues").alias("profile_null_issues"),
        F.lit(True).alias("in_profile"))
    both = logged.join(fresh, "snapshot_name", "full_outer")
    same = (F.col("logged_status").eqNullSafe(F.col("profile_status"))
            & F.col("logged_total_rows").eqNullSafe(F.col("profile_total_rows"))
            & F.col("logged_distinct_teams").eqNullSafe(F.col("profile_distinct_teams"))
            & F.col("logged_null_issues").eqNullSafe(F.col("profile_null_issues"))
            & F.col("in_log").isNotNull() & F.col("in_profile").isNotNull())
    return both.filter(~same).select(
        "snapshot_name", "logged_status", "profile_status", "logged_total_rows",
        "profile_total_rows", "logged_null_issues", "profile_null_issues")
