"""Folders that count from the moment they are complete.

Spark marks a written folder as complete in one last step.  A table whose versions are
such folders can therefore be replaced as a whole, columns included: readers take the newest complete
version, and a run that stops halfway leaves the one before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapdeck.sources.tables import exists, read_or_empty

COMPLETE = "_SUCCESS"


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``, sorted; none if it doesn't exist."""
    if not exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has ended."""
    return exists(spark, f"{path}/{COMPLETE}")


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete version of the table at ``path``."""
    for name in reversed(child_folders(spark, path)):
        if name.startswith("version-") and is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest complete version with its own columns; an empty table of ``schema`` if there is none."""
    return read_or_empty(spark, current_version(spark, path) or f"{path}/version-none", schema)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``; earlier versions stay as they are."""
    taken = [int(name.removeprefix("version-")) for name in child_folders(df.sparkSession, path)
             if name.removeprefix("version-").isdigit()]
    target = f"{path}/version-{max(taken, default=0) + 1:08d}"
    df.write.parquet(target)
    return target
