"""Read-only views that expose the stored fact and log to reporting.

The views are defined in SQL over the stored Parquet folders, so every query
of a view lists the folder again: a report sees appended rows without a copy
and without re-creating the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdeck.sources.tables import exists

FACT_VIEW_COLUMNS = ("Team", "Wins", "Losses", "WinPct", "SnapshotDate", "Season", "ingested_at")
LOG_VIEW_COLUMNS = ("snapshot_name", "total_rows", "distinct_teams", "null_issues", "status")


def serving_views(fact: DataFrame, log: DataFrame, fact_view: str = "report_standings",
                  log_view: str = "report_validation_log") -> tuple[DataFrame, DataFrame]:
    """Register views over two DataFrames (their plans, not copies) and return them."""
    f = fact.select(*FACT_VIEW_COLUMNS)
    lg = log.select(*LOG_VIEW_COLUMNS)
    f.createOrReplaceTempView(fact_view)
    lg.createOrReplaceTempView(log_view)
    return f, lg


def _path_view(spark: SparkSession, name: str, path: str, columns: tuple[str, ...]) -> DataFrame:
    cols = ", ".join(f"`{c}`" for c in columns)
    location = path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS "
              f"SELECT {cols} FROM parquet.`{location}`")
    return spark.table(name)


def publish_serving_views(spark: SparkSession, fact_path: str, log_path: str,
                          fact_view: str = "report_standings",
                          log_view: str = "report_validation_log") -> tuple[DataFrame, DataFrame]:
    """Views over the stored fact and log folders (both must have been written)."""
    for path in (fact_path, log_path):
        if not exists(spark, path):
            raise FileNotFoundError(f"no stored table at {path}")
    return (_path_view(spark, fact_view, fact_path, FACT_VIEW_COLUMNS),
            _path_view(spark, log_view, log_path, LOG_VIEW_COLUMNS))
