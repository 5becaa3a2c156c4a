"""Table sources and sinks.

Sources are Parquet tables, one folder (or file) per table below a root path.
Stored tables written by the jobs are Parquet datasets partitioned by day:

* the raw snapshot table and the fact by snapshot date, so a daily run touches
  one partition and readers prune the rest;
* the validation log by the date of ``validated_at``;
* the team dimension by competition, so one competition can be replaced alone.

Replacing rows inside a partition is done as read, stage, overwrite: the new
content of the touched partitions is written to a staging folder first and then
swapped in with dynamic partition overwrite, so a reader never sees a partition
that is being read and rewritten by the same plan.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdeck import spec


def _status(spark: SparkSession, path: str):
    """(exists, is a folder) of a path on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False, False
    return True, fs.getFileStatus(hpath).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has been written at ``path``."""
    return _status(spark, path)[0]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    return _status(spark, path)[1]


def table_path(spark: SparkSession, root: str, name: str) -> str:
    """Path of a source table below ``root``: a folder or a single ``.parquet`` file."""
    folder = f"{root.rstrip('/')}/{name}"
    if exists(spark, folder):
        return folder
    return f"{folder}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table below ``root``."""
    return spark.read.parquet(table_path(spark, root, name))


def spread(df: DataFrame) -> DataFrame:
    """Deal rows over ``spark.snapdeck.parse.tasks`` tasks before CPU-heavy parsing, if that is set.

    Unset, the scan's own splits are parsed where they are read, which suits tables of
    many files.  A table stored as one file is otherwise parsed by a single task.
    """
    tasks = df.sparkSession.conf.get("spark.snapdeck.parse.tasks", None)
    return df.repartition(int(tasks)) if tasks else df


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType,
                  columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a stored table, or an empty typed table when it was never written."""
    df = None
    if exists(spark, path):
        try:
            df = spark.read.parquet(path)
        except AnalysisException as err:
            # A write of no rows leaves a folder without data files.
            if "UNABLE_TO_INFER_SCHEMA" not in str(err):
                raise
    if df is None:
        df = spark.createDataFrame([], schema)
    if columns:
        df = df.select(*columns)
    return df


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The fact store in its column order (the partition column is read last)."""
    return read_or_empty(spark, path, spec.FACT_SCHEMA, spec.FACT_COLUMNS)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The validation log store in its column order."""
    return read_or_empty(spark, path, spec.LOG_SCHEMA, spec.LOG_COLUMNS)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw snapshot store in its column order, then its partition column.

    Jobs that take only some snapshots use the partition column to skip the other days.
    """
    df = read_or_empty(spark, path, f"{spec.RAW_SCHEMA}, {spec.RAW_PARTITION} date")
    return df.select(*spec.RAW_COLUMNS, spec.RAW_PARTITION)


def conform(df: DataFrame, schema: str, columns: tuple[str, ...]) -> DataFrame:
    """Select ``columns`` cast to ``schema``, NULL-filling absent ones.

    A column the target does not know is an error: appends never merge schemas.
    """
    target = StructType.fromDDL(schema)
    unknown = [c for c in df.columns if c not in target.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the target schema: {unknown}")
    cols = []
    for fld in target.fields:
        if fld.name in df.columns:
            cols.append(F.col(fld.name).cast(fld.dataType).alias(fld.name))
        else:
            cols.append(F.lit(None).cast(fld.dataType).alias(fld.name))
    return df.select(*cols).select(*columns)


def restrict_to(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the first column of ``values``.

    Used on tables partitioned by ``column`` (a date).  The least and greatest
    value are subqueries that Spark evaluates before the scan, so partitions
    outside them are never read; a semi-join picks the exact values.
    """
    wanted = values.select(F.col(values.columns[0]).alias(column))
    least, greatest = (wanted.agg(end(column)).scalar() for end in (F.min, F.max))
    return (df.filter((F.col(column) >= least) & (F.col(column) <= greatest))
            .join(wanted.distinct(), column, "left_semi"))


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort by ``columns`` before a partitioned write.

    Hash-partitioning by the partition column would send a whole day (what a
    daily run writes) to one task.  Range partitioning samples the keys and
    cuts even a single day or snapshot into balanced tasks, and each task
    writes files sorted by the columns, so readers can skip by min/max.
    """
    return df.repartitionByRange(*columns).sortWithinPartitions(*columns)


def append_fact(df: DataFrame, path: str) -> int:
    """Append fact rows into their date partitions; returns the number of rows written.

    The count is observed above the range exchange, so the sampling pass of
    the range partitioner does not count rows a second time.
    """
    obs = Observation(f"append-{uuid.uuid4().hex}")
    out = clustered(df.select(*spec.FACT_COLUMNS), "SnapshotDate", "snapshot_name", "Team")
    (out.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("append").partitionBy("SnapshotDate").parquet(path))
    return int(obs.get["rows"])


def _log_rows(df: DataFrame) -> DataFrame:
    """Verdict rows spread by (day, snapshot): one small row per snapshot, no sampling pass."""
    rows = df.select(*spec.LOG_COLUMNS).withColumn("validated_day", F.to_date("validated_at"))
    return rows.repartition("validated_day", "snapshot_name")


def append_log(df: DataFrame, path: str) -> None:
    """Append verdict rows to the log, partitioned by the day they were made."""
    _log_rows(df).write.mode("append").partitionBy("validated_day").parquet(path)


def overwrite_log(df: DataFrame, path: str) -> None:
    """Replace the whole log with ``df``."""
    (_log_rows(df).write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy("validated_day").parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_column: str,
                         sort_columns: tuple[str, ...] = (), small_rows: bool = False) -> None:
    """Replace exactly the partitions present in ``df``; others stay as they are.

    Large tables are range-partitioned first (``clustered``).  Tables of one
    small row per fetch or snapshot (``small_rows``) are hash-spread by the
    partition and sort columns instead, which needs no sampling pass.
    """
    if small_rows:
        out = df.repartition(partition_column, *sort_columns)
    else:
        out = clustered(df, partition_column, *sort_columns)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_column).parquet(path))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_counted(df: DataFrame, path: str, **conditions) -> tuple[DataFrame, dict]:
    """Stage ``df`` and count its rows (``rows``) and the rows meeting each named condition.

    The counts are observed while the staging write runs, so they cost no
    extra pass over the data.  An empty result reads back as an empty table.
    """
    obs = Observation(f"staged-{uuid.uuid4().hex}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(cond).alias(name) for name, cond in conditions.items()]
    df.observe(obs, *metrics).write.mode("overwrite").parquet(path)
    counts = {k: int(v) for k, v in obs.get.items()}
    staged = read_or_empty(df.sparkSession, path, df.schema)
    return staged, counts
