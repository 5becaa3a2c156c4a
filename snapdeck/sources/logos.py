"""Logo files read from a folder tree: ``<competition>/<variant>/<code>_<l|d>.svg``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_logo_folder(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root`` as (path relative to root, UTF-8 text), like the logo listing."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "content"))
    base = root.rstrip("/").split(":", 1)[-1] + "/"
    path = F.col("path")
    start = F.locate(base, path) + F.lit(len(base))
    relative = path.substr(start, F.length(path))
    return files.select(relative.alias("path"), F.decode(F.col("content"), "UTF-8").alias("svg"))
