"""The team dimension: team-to-code map, logo files and inline logo URIs.

Logo files are listed as ``<competition>/<variant>/<code>_<l|d>.svg``; each
becomes a ``data:`` URI that a report can show without storage access.  The
encoding runs as Spark string functions (``url_encode`` plus a fixed set of
replacements), so no logo text leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code
from snapdeck.functions.values import evaluated_once, svg_data_uri
from snapdeck.sources.tables import spread
from snapdeck.operators.catalog import competition_keys
from snapdeck.spec import MAX_URI_LENGTH, SNAPSHOT_PREFIX

# Logo path: competition, variant folder, code, variant letter.
LOGO_PATH = r"^([^/]+)/(light|dark)/([^/]+)_([ld])\.svg$"
# Variant folders and the letter their files end with.
VARIANT_LETTER = {"light": "l", "dark": "d"}
VARIANTS = ("light", "dark")


def logo_files(assets: DataFrame) -> DataFrame:
    """Logo files with their parsed path parts; a file listed twice appears twice."""
    path = F.col("path")
    parts = assets.select(
        "path",
        F.regexp_extract(path, LOGO_PATH, 1).alias("competition_code"),
        F.regexp_extract(path, LOGO_PATH, 3).alias("code"),
        F.regexp_extract(path, LOGO_PATH, 2).alias("variant"),
        F.regexp_extract(path, LOGO_PATH, 4).alias("letter"),
        path.rlike(LOGO_PATH).alias("is_logo"),
        "svg")
    letter_ok = F.lit(False)
    for variant, letter in VARIANT_LETTER.items():
        letter_ok = letter_ok | ((F.col("variant") == variant) & (F.col("letter") == letter))
    return (parts.filter(F.col("is_logo") & letter_ok)
                 .select("path", "competition_code", "code", "variant", "svg"))


def logo_asset_index(assets: DataFrame) -> DataFrame:
    """One row per logo file: competition, team code, variant and the file text."""
    return (logo_files(assets).dropDuplicates(["path"])
            .select("competition_code", "code", "variant", "svg"))


def _encoded(assets: DataFrame) -> DataFrame:
    """Logo files with their data URI, encoded once per file row."""
    files = spread(logo_files(assets))
    return (files.select("path", "competition_code", "code", "variant",
                         evaluated_once(svg_data_uri(F.col("svg"))).alias("uri"))
                 .withColumn("uri_length", F.length("uri").cast("int")))


def logo_data_uris(assets: DataFrame) -> DataFrame:
    """Every logo as an inline data URI, with its length in characters."""
    return (_encoded(assets).dropDuplicates(["path"])
            .select("competition_code", "code", "variant", "uri", "uri_length"))


def oversized_logo_uris(assets: DataFrame, limit: int = MAX_URI_LENGTH) -> DataFrame:
    """Logos whose data URI exceeds the report's text limit (the limit itself is accepted).

    Long URIs are reported with their length, never cut short; only the small
    columns travel through the duplicate removal.
    """
    return (_encoded(assets).filter(F.col("uri_length") > limit)
            .select("path", "competition_code", "code", "variant", "uri_length")
            .dropDuplicates(["path"])
            .select("competition_code", "code", "variant", "uri_length"))


def _mapping_profile(team_codes: DataFrame) -> DataFrame:
    """Per competition: distinct mapped teams and teams with more than one row."""
    per_team = team_codes.groupBy("competition_code", spec.TEAM).agg(F.count(F.lit(1)).alias("rows"))
    return per_team.groupBy("competition_code").agg(
        F.count(spec.TEAM).alias("mapped_teams"),
        F.count_if(F.col("rows") > 1).alias("repeated_teams"))


def team_code_violations(team_codes: DataFrame, competitions: DataFrame) -> DataFrame:
    """Competitions whose map has the wrong size, an unknown code, or teams mapped twice."""
    mapped = _mapping_profile(team_codes)
    expected = competition_keys(competitions).select(
        "competition_code", F.col("expected_teams").cast("int").alias("expected"))
    out = mapped.join(expected, "competition_code", "full_outer").select(
        "competition_code",
        F.coalesce("mapped_teams", F.lit(0)).cast("long").alias("mapped_teams"),
        "expected",
        F.coalesce("repeated_teams", F.lit(0)).cast("long").alias("repeated_teams"))
    bad = (F.col("expected").isNull() | (F.col("mapped_teams") != F.col("expected"))
           | (F.col("repeated_teams") > 0))
    return out.filter(bad)


def missing_logo_variants(team_codes: DataFrame, assets: DataFrame) -> DataFrame:
    """Mapped teams lacking a light or a dark logo (codes compared ignoring case)."""
    wanted = (team_codes.select("competition_code", spec.TEAM, "code").distinct()
              .withColumn("variant", F.explode(F.array(*[F.lit(v) for v in VARIANTS])))
              .withColumn("code_key", F.lower("code")))
    have = (logo_asset_index(assets)
            .select("competition_code", "variant", F.lower("code").alias("code_key")))
    return (wanted.join(have, ["competition_code", "variant", "code_key"], "left_anti")
                  .select("competition_code", spec.TEAM, "code", "variant"))


def team_code_lookup(team_codes: DataFrame) -> DataFrame:
    """Per (competition, exact team name), the least upper-cased code."""
    return (team_codes.groupBy("competition_code", spec.TEAM)
            .agg(F.min(F.upper("code")).alias("TeamCode")))


def standings_with_team_logos(fact: DataFrame, team_codes: DataFrame,
                              prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Every fact row with its team code (NULL when the map does not name the team exactly).

    The map is reduced to one row per (competition, team) before the join, so
    the join can never multiply fact rows.
    """
    keyed = fact.withColumn("competition_code", competition_code("snapshot_name", prefix))
    return (keyed.join(team_code_lookup(team_codes), ["competition_code", spec.TEAM], "left")
                 .select(*spec.FACT_COLUMNS, "TeamCode"))


def enrich_with_dimension(fact: DataFrame, dimension: DataFrame,
                          prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Fact rows with their team's code and logo URIs from the dimension (exact team match).

    The dimension has one row per (competition, team), so the left join keeps
    exactly the fact's rows; unmatched teams get NULLs.
    """
    keyed = fact.withColumn("competition_code", competition_code("snapshot_name", prefix))
    dim = dimension.select("competition_code", spec.TEAM, "TeamCode", "LogoUrl", "LogoUrlDark")
    return (keyed.join(dim, ["competition_code", spec.TEAM], "left")
                 .select(*spec.FACT_COLUMNS, "TeamCode", "LogoUrl", "LogoUrlDark"))


def unmatched_fact_teams(fact: DataFrame, team_codes: DataFrame,
                         prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Fact teams that the map does not name exactly, with their fact row counts."""
    teams = (fact.groupBy(competition_code("snapshot_name", prefix).alias("competition_code"),
                          spec.TEAM)
                 .agg(F.count(F.lit(1)).alias("fact_rows")))
    mapped = team_codes.select("competition_code", spec.TEAM)
    return teams.join(mapped, ["competition_code", spec.TEAM], "left_anti")


def encoded_logos(assets: DataFrame) -> DataFrame:
    """One row per logo file: path parts, data URI and its length."""
    return _encoded(assets).dropDuplicates(["path"])


def build_team_dimension(team_codes: DataFrame, assets: DataFrame, competitions: DataFrame,
                         limit: int = MAX_URI_LENGTH, encoded: DataFrame | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """Dimension rows of complete competitions, and the failed checks of the others.

    A competition is accepted when its map has exactly ``expected_teams``
    distinct teams and no team twice, every mapped team has a light and a dark
    logo (codes compared ignoring case), and no URI is longer than ``limit``.
    Returns ``(rows, rejected)``; ``rejected`` has one row per competition with
    the list of failed checks.

    Logo choice and checks run on small columns (path and URI length); the
    URI text is joined in by path only for rows of accepted competitions.
    ``encoded`` may pass ``encoded_logos(assets)`` already staged.
    """
    if encoded is None:
        encoded = encoded_logos(assets)
    keyed = encoded.select("competition_code", F.lower("code").alias("code_key"), "variant",
                           F.struct("path", "uri_length").alias("file"))
    per_code = keyed.groupBy("competition_code", "code_key").agg(
        *[F.min(F.when(F.col("variant") == v, F.col("file"))).alias(v) for v in VARIANTS])
    mapping = team_codes.select("competition_code", spec.TEAM, "code")
    teams = (mapping.withColumn("code_key", F.lower("code"))
                    .join(per_code, ["competition_code", "code_key"], "left"))
    too_long = F.lit(False)
    for v in VARIANTS:
        too_long = too_long | (F.col(f"{v}.uri_length") > limit)
    checks = teams.groupBy("competition_code").agg(
        F.count_distinct(spec.TEAM).alias("mapped_teams"),
        F.count(F.lit(1)).alias("mapped_rows"),
        F.count_if(F.col("light").isNull() | F.col("dark").isNull()).alias("missing_logos"),
        F.count_if(F.coalesce(too_long, F.lit(False))).alias("long_uris"))
    expected = competition_keys(competitions).select("competition_code", "expected_teams")
    graded = checks.join(expected, "competition_code", "full_outer")
    failed = F.filter(F.array(
        F.when(F.col("expected_teams").isNull(), F.lit("unknown_competition")),
        F.when(F.coalesce(F.col("mapped_teams"), F.lit(0)) != F.col("expected_teams"),
               F.lit("team_count")),
        F.when(F.col("mapped_rows") > F.col("mapped_teams"), F.lit("team_mapped_twice")),
        F.when(F.col("missing_logos") > 0, F.lit("missing_logo")),
        F.when(F.col("long_uris") > 0, F.lit("uri_too_long")),
    ), lambda x: x.isNotNull())
    verdicts = graded.select("competition_code", failed.alias("failed_checks"))
    accepted = verdicts.filter(F.size("failed_checks") == 0).select("competition_code")
    rejected = verdicts.filter(F.size("failed_checks") > 0)
    uri_of = encoded.select("path", "uri")
    rows = (teams.join(accepted, "competition_code", "left_semi")
                 .select("competition_code", spec.TEAM, F.upper("code").alias("TeamCode"),
                         F.col("light.path").alias("light_path"), F.col("dark.path").alias("dark_path"))
                 .join(uri_of.withColumnRenamed("path", "light_path")
                             .withColumnRenamed("uri", "LogoUrl"), "light_path")
                 .join(uri_of.withColumnRenamed("path", "dark_path")
                             .withColumnRenamed("uri", "LogoUrlDark"), "dark_path")
                 .select("competition_code", spec.TEAM, "TeamCode", "LogoUrl", "LogoUrlDark"))
    return rows, rejected
