"""Refresh of the team dimension, one competition at a time.

A competition is written only when its whole map and all its logos pass the
checks; its partition (rows and schema) is then replaced.  A rejected
competition writes nothing and keeps its previous rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapdeck.operators.dimension import build_team_dimension, encoded_logos
from snapdeck.session import work_folder
from snapdeck.sources.tables import conform, overwrite_partitions, stage, stage_counted
from snapdeck.sources.versions import read_current, write_version
from snapdeck.spec import DIMENSION_SCHEMA, MAX_URI_LENGTH


@dataclass
class DimensionResult:
    rows: DataFrame
    rejected: DataFrame


def refresh_team_dimension(spark: SparkSession, team_codes: DataFrame, assets: DataFrame,
                           competitions: DataFrame, dimension_path: str,
                           limit: int = MAX_URI_LENGTH) -> DimensionResult:
    """Build the dimension rows of complete competitions and replace their partitions."""
    work = work_folder(spark, "dimension")
    encoded = stage(encoded_logos(assets), f"{work}/encoded")
    rows, rejected = build_team_dimension(team_codes, assets, competitions, limit, encoded)
    staged, counts = stage_counted(rows, f"{work}/rows")
    if counts["rows"]:
        overwrite_partitions(staged, dimension_path, "competition_code", ("Team",))
    return DimensionResult(staged, stage(rejected, f"{work}/rejected"))


def replace_team_dimension(spark: SparkSession, team_codes: DataFrame, assets: DataFrame, competitions: DataFrame,
                           dimension_path: str, limit: int = MAX_URI_LENGTH) -> DimensionResult:
    """Write the whole dimension anew, columns included, as the next version of the table.

    Complete competitions get the rows built now.  All others keep their stored rows; columns that
    an older layout lacks are NULL, and a stored column that the dimension doesn't know is an error.
    Readers see the stored version until the new one is complete (``sources.versions``).
    """
    work = work_folder(spark, "dimension")
    encoded = stage(encoded_logos(assets), f"{work}/encoded")
    rows, rejected = build_team_dimension(team_codes, assets, competitions, limit, encoded)
    rows = stage(rows, f"{work}/rows")
    columns = tuple(StructType.fromDDL(DIMENSION_SCHEMA).fieldNames())
    stored = conform(read_current(spark, dimension_path, DIMENSION_SCHEMA), DIMENSION_SCHEMA, columns)
    kept = stored.join(rows.select("competition_code").distinct(), "competition_code", "left_anti")
    write_version(kept.select(*columns).unionByName(rows.select(*columns)), dimension_path)
    return DimensionResult(read_current(spark, dimension_path, DIMENSION_SCHEMA), stage(rejected, f"{work}/rejected"))
