"""Tables that are replaced as a whole: the team dimension with new columns, and merged daily tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.plans import dimension
from snapdeck.sources import versions
from snapdeck.sources.snapshot_tables import consolidate_daily_tables, scan_daily_tables
from snapdeck.sources.tables import exists
from tests.builders import competitions, raw, snapshot

OLD_LAYOUT = "competition_code string, Team string, TeamCode string"


def dimension_tables(spark):
    codes = spark.createDataFrame([("aa", "A", "a1"), ("aa", "B ", "b1"), ("bb", "X", "x1"), ("bb", "Y", "y1")],
                                  spec.TEAM_CODE_SCHEMA)
    files = [(f"{place}/{variant}/{code}_{variant[0]}.svg", f"<svg>{code}</svg>")
             for place, code in (("aa", "a1"), ("aa", "b1"), ("bb", "x1")) for variant in ("light", "dark")]
    return codes, spark.createDataFrame(files, spec.LOGO_ASSET_SCHEMA), competitions(spark, (("aa", 2), ("bb", 2)))


def rows(df):
    return sorted((r.competition_code, r.Team, r.TeamCode, r.LogoUrl is None) for r in df.collect())


def test_a_dimension_of_an_older_layout_is_replaced(spark, scratch):
    path = f"{scratch}/dimension"
    stored = [("aa", "Gone", "G"), ("bb", "X", "OLD"), ("cc", "Z", "Z")]
    versions.write_version(spark.createDataFrame(stored, OLD_LAYOUT), path)
    expected = [("aa", "A", "A1", False), ("aa", "B ", "B1", False), ("bb", "X", "OLD", True), ("cc", "Z", "Z", True)]
    for _ in range(2):
        result = dimension.replace_team_dimension(spark, *dimension_tables(spark), path)
        assert rows(result.rows) == expected
        assert result.rows.columns == ["competition_code", "Team", "TeamCode", "LogoUrl", "LogoUrlDark"]
        assert {r.competition_code for r in result.rejected.collect()} == {"bb"}


def test_a_stopped_replacement_leaves_the_stored_version(spark, scratch):
    path = f"{scratch}/dimension"
    versions.write_version(spark.createDataFrame([("aa", "Gone", "G")], OLD_LAYOUT), path)
    failing = spark.range(4).select(F.raise_error(F.lit("stopped")).cast("string").alias("competition_code"))
    with pytest.raises(Exception, match="stopped"):
        versions.write_version(failing, path)
    assert versions.read_current(spark, path, OLD_LAYOUT).collect() == [("aa", "Gone", "G")]
    assert len(rows(dimension.replace_team_dimension(spark, *dimension_tables(spark), path).rows)) == 2


@pytest.fixture()
def database(spark, scratch):
    name = f"daily_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/database'")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def test_daily_tables_are_merged_by_column_name(spark, scratch, database):
    first = raw(spark, snapshot("raw_standings_aa_20260501", ("A", "A", "B")))
    second = raw(spark, snapshot("raw_standings_aa_20260502", ("A",)))
    first.drop("Season").write.saveAsTable(f"{database}.raw_snapshot_20260501")
    second.select(*reversed(second.columns)).write.saveAsTable(f"{database}.raw_snapshot_20260502")
    second.withColumn("Season", F.lit(2026)).write.saveAsTable(f"{database}.raw_snapshot_20260503")
    second.write.saveAsTable(f"{database}.other_20260502")
    found = consolidate_daily_tables(spark, "raw_snapshot_", f"{scratch}/merged", database)
    assert found.columns == ["source_table", *spec.RAW_COLUMNS]
    assert sorted((r.source_table[-8:], r.Team, r.Wins, r.Season) for r in found.collect()) == [
        ("20260501", "A", 1.0, None), ("20260501", "A", 2.0, None), ("20260501", "B", 3.0, None),
        ("20260502", "A", 1.0, 2026), ("20260503", "A", 1.0, 2026)]
    with pytest.raises(ValueError, match="raw_snapshot_20260501.*Season"):
        scan_daily_tables(spark, "raw_snapshot_", database, strict=True)
    assert scan_daily_tables(spark, "none_", database).collect() == []


def test_an_unknown_column_stops_the_merge_before_it_writes(spark, scratch, database):
    table = raw(spark, snapshot("raw_standings_aa_20260501")).withColumn("Coach", F.lit("x"))
    table.write.saveAsTable(f"{database}.raw_snapshot_20260501")
    with pytest.raises(ValueError, match="raw_snapshot_20260501.*Coach"):
        consolidate_daily_tables(spark, "raw_snapshot_", f"{scratch}/merged", database)
    assert not exists(spark, f"{scratch}/merged")
