"""Snapshots stored as one catalog table per day.

Older deployments keep each snapshot in its own table named
``raw_standings_<code>_<yyyyMMdd>``.  These helpers discover such tables in the
catalog and read them as one DataFrame tagged with ``snapshot_name``, so every
operator works on them unchanged.  The partitioned layout (one table,
partitioned by day) is preferred: it is one scan, while this layout adds one
scan per table to the plan.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdeck import spec
from snapdeck.sources.tables import read_or_empty
from snapdeck.spec import SNAPSHOT_PREFIX


def discover_snapshot_tables(spark: SparkSession, prefix: str = SNAPSHOT_PREFIX,
                             database: str | None = None) -> DataFrame:
    """A manifest-like table of catalog tables whose name starts with ``prefix``, sorted by name."""
    names = sorted(t.name for t in spark.catalog.listTables(database)
                   if t.name.startswith(prefix))
    return spark.createDataFrame([(n,) for n in names], "snapshot_name string")


def read_snapshot_tables(spark: SparkSession, names: list[str], strict: bool = False,
                         database: str | None = None) -> DataFrame:
    """Union the named snapshot tables by column name, each row tagged with its table name.

    With ``strict`` every table must have the same columns; otherwise missing
    columns are NULL-filled.  A column the raw schema does not know is an
    error either way.  No names means an empty raw table.
    """
    if not names:
        return spark.createDataFrame([], spec.RAW_SCHEMA)
    known = set(spec.RAW_COLUMNS)
    frames = []
    for name in names:
        table = spark.table(f"{database}.{name}" if database else name)
        unknown = [c for c in table.columns if c not in known]
        if unknown:
            raise ValueError(f"{name} has columns outside the raw schema: {unknown}")
        frames.append(table.withColumn("snapshot_name", F.lit(name)))
    if strict:
        columns = set(frames[0].columns)
        for name, frame in zip(names, frames):
            if set(frame.columns) != columns:
                raise ValueError(f"{name} does not have the columns {sorted(columns)}")
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=not strict), frames)
    for fld in spec.RAW_SCHEMA.split(","):
        col, kind = fld.split()
        if col not in union.columns:
            union = union.withColumn(col, F.lit(None).cast(kind))
    return union.select(*spec.RAW_COLUMNS)


def scan_daily_tables(spark: SparkSession, prefix: str, database: str | None = None, strict: bool = False) -> DataFrame:
    """All rows of the catalog tables whose name starts with ``prefix``, each with its ``source_table``.

    Columns are matched by name.  Tables with the same columns are read in one scan of all their
    folders, so the plan grows with the number of layouts, not of days; a row's table is
    known from the folder of its file.  A column outside the raw schema is an error, with ``strict`` also
    a missing one.  No such table gives no rows.
    """
    known = StructType.fromDDL(spec.RAW_SCHEMA)
    columns = f"source_table string, {spec.RAW_SCHEMA}"
    scope = f" IN `{database}`" if database else ""
    layouts: dict[str, list[tuple[str, str]]] = defaultdict(list)
    for table in spark.sql(f"SHOW TABLE EXTENDED{scope} LIKE '{prefix}*'").collect():
        if table.isTemporary or not table.tableName.startswith(prefix):
            continue
        name = f"`{database}`.`{table.tableName}`" if database else f"`{table.tableName}`"
        schema = spark.table(name).schema
        unknown = [c for c in schema.fieldNames() if c not in known.fieldNames()]
        missing = [c for c in known.fieldNames() if c not in schema.fieldNames()]
        if unknown or (strict and missing):
            raise ValueError(f"{table.tableName}: " + (f"unknown columns {unknown}" if unknown else f"no columns {missing}"))
        layouts[schema.json()].append((table.tableName, re.search("Location: (.*)", table.information)[1]))
    parts = [spark.createDataFrame([], columns)]
    for schema, tables in layouts.items():
        # Files and tables name the same folder with different numbers of slashes.
        folders = spark.createDataFrame([(name, re.sub("^[a-z0-9]+:/+", "/", place)) for name, place in tables],
                                        "source_table string, folder string")
        rows = (spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(*[place for _, place in tables])
                .withColumn("folder", F.regexp_replace(F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1),
                                                       "^[a-z0-9]+:/+", "/")))
        absent = {f.name: F.lit(None).cast(f.dataType) for f in known.fields if f.name not in rows.columns}
        parts.append(rows.join(F.broadcast(folders), "folder").withColumns(absent)
                     .select("source_table", *[F.col(f.name).cast(f.dataType) for f in known.fields]))
    return reduce(DataFrame.unionByName, parts)


def consolidate_daily_tables(spark: SparkSession, prefix: str, target: str, database: str | None = None,
                             strict: bool = False) -> DataFrame:
    """Merge the tables of ``scan_daily_tables`` into one at ``target``; nothing is written if one doesn't fit."""
    merged = scan_daily_tables(spark, prefix, database, strict)
    merged.write.mode("overwrite").parquet(target)
    return read_or_empty(spark, target, merged.schema)
