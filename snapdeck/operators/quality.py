"""Data-quality checks over raw snapshots, any number of snapshots in one job.

Every check is a grouped aggregation keyed by ``snapshot_name`` (partial
aggregation on the map side, so a very large snapshot never gathers in one
task); rule lists are built as arrays of structs and exploded in rule order.

Two rule sets exist on purpose:

* the ingest rules count distinct non-NULL teams, and reject NULL/NaN measures,
  values below a minimum and repeated teams (two NULL teams are a repeat);
* the load profile counts rows, distinct teams with NULL as one value and rows
  holding any missing value, and passes a snapshot only at exactly (n, n, 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdeck import spec
from snapdeck.functions.names import competition_code, name_date
from snapdeck.functions.values import is_missing, timestamp_value, verdict
from snapdeck.operators.catalog import named_snapshots
from snapdeck.sources.tables import conform
from snapdeck.spec import MEASURES, SNAPSHOT_PREFIX, IngestRules

DEFAULT_RULES = IngestRules()

#: Slices in which the rows of one snapshot are joined.
SNAPSHOT_SLICES = 32
#: Entries up to which a list of snapshots grows by its slices.
SLICE_ENTRIES = 32_000

# Wording of the ingest failure message and of each rule line.
FAILURE_HEADER = "❌ DATA VALIDATION FAILED:"
ENTITY_COUNT_LINE = "Expected %d teams, found %d"
NOT_NULL_LINE = "Null values found in column: "
MINIMUM_LINE = "Invalid values in: "
UNIQUE_LINE = "Duplicate teams found in dataset"
RANGE_LINE = "Values out of range in: "


def snapshot_summary(raw: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """Per snapshot name, every count the checks read, in one aggregation."""
    team = F.col(spec.TEAM)
    any_missing = team.isNull()
    for c in MEASURES:
        any_missing = any_missing | is_missing(c)
    aggs = [
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(team).alias("named_teams"),
        F.max(team.isNull().cast("long")).alias("null_team"),
        F.count_if(any_missing).alias("null_issues"),
    ]
    aggs += [F.count_if(is_missing(c)).alias(f"missing_{c}") for c in rules.null_columns]
    aggs += [F.count_if(F.col(c) < F.lit(rules.minimum)).alias(f"below_{c}")
             for c in rules.minimum_columns]
    if rules.check_range:
        c = F.col(rules.range_column)
        aggs.append(F.count_if(F.isnan(c) | (c < rules.range_low) | (c > rules.range_high))
                    .alias("out_of_range"))
    out = raw.groupBy("snapshot_name").agg(*aggs)
    return out.withColumn("distinct_teams", F.col("named_teams") + F.col("null_team"))


def _profiled(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
              rules: IngestRules, prefix: str) -> DataFrame:
    """Landed names joined with their raw summary; empty snapshots get zero counts."""
    named = named_snapshots(manifest, competitions, prefix)
    summary = snapshot_summary(raw, rules)
    joined = named.join(summary, "snapshot_name", "left")
    zero = [c for c in summary.columns if c != "snapshot_name"]
    return joined.fillna(0, subset=zero)


def profile_columns(df: DataFrame) -> DataFrame:
    """The log's profile columns and verdict from a joined summary."""
    status = verdict(F.col("total_rows"), F.col("distinct_teams"), F.col("null_issues"),
                     F.col("expected"), F.col("snapshot_date").isNotNull() & F.col("known"))
    return df.select("snapshot_name",
                     F.col("total_rows").cast("long").alias("total_rows"),
                     F.col("distinct_teams").cast("long").alias("distinct_teams"),
                     F.col("null_issues").cast("long").alias("null_issues"),
                     status.alias("status"))


def snapshot_profiles(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                      prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Rows, distinct teams (NULL as one) and rows with a missing value, with a verdict."""
    return profile_columns(_profiled(manifest, raw, competitions, DEFAULT_RULES, prefix))


def batch_gate(profiles: DataFrame) -> DataFrame:
    """Counts of checked, passed and failed snapshots; open only when none failed."""
    return (profiles.agg(F.count(F.lit(1)).alias("checked"),
                         F.count_if(F.col("status") == spec.PASS).alias("passed"),
                         F.count_if(F.col("status") == spec.FAIL).alias("failed"))
                    .withColumn("gate_open", F.col("failed") == 0))


def _rule(rule: str, column: str | None, line: Column) -> Column:
    return F.struct(F.lit(rule).alias("rule"), F.lit(column).cast("string").alias("column_name"),
                    line.alias("line"))


def _rule_items(df: DataFrame, rules: IngestRules) -> Column:
    """Broken rules of each snapshot, in rule order, as structs (rule, column, line)."""
    found = F.col("named_teams")
    expected = F.col("expected")
    items = [F.when(expected.isNull() | (found != expected),
                    _rule("entity_count", None, F.format_string(ENTITY_COUNT_LINE, expected, found)))]
    for c in rules.null_columns:
        items.append(F.when(F.col(f"missing_{c}") > 0,
                            _rule("not_null", c, F.lit(NOT_NULL_LINE + c))))
    for c in rules.minimum_columns:
        items.append(F.when(F.col(f"below_{c}") > 0,
                            _rule("minimum", c, F.lit(MINIMUM_LINE + c + " "))))
    if rules.check_range:
        items.append(F.when(F.col("out_of_range") > 0,
                            _rule("range", rules.range_column,
                                  F.lit(RANGE_LINE + rules.range_column))))
    items.append(F.when(F.col("total_rows") > F.col("distinct_teams"),
                        _rule("unique", None, F.lit(UNIQUE_LINE))))
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def broken_rule_count(df: DataFrame, rules: IngestRules = DEFAULT_RULES) -> Column:
    """How many ingest rules a summarised snapshot (or response) breaks."""
    return F.size(_rule_items(df, rules))


def violations_from_summary(df: DataFrame, rules: IngestRules = DEFAULT_RULES,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Explode each snapshot's broken rules into (snapshot_name, position, rule, column_name).

    Columns named in ``keep`` are carried along after those four.
    """
    exploded = df.select("snapshot_name", *keep,
                         F.posexplode(_rule_items(df, rules)).alias("pos", "item"))
    return exploded.select("snapshot_name", (F.col("pos") + 1).cast("int").alias("position"),
                           F.col("item.rule").alias("rule"),
                           F.col("item.column_name").alias("column_name"), *keep)


def raw_ingest_violations(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                          rules: IngestRules = DEFAULT_RULES,
                          prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """The ingest rules applied to every landed snapshot, one row per broken rule."""
    return violations_from_summary(_profiled(manifest, raw, competitions, rules, prefix), rules)


def messages_from_summary(df: DataFrame, rules: IngestRules = DEFAULT_RULES) -> DataFrame:
    """The ingest failure message of every failing snapshot of a known competition."""
    items = _rule_items(df, rules)
    lines = F.transform(items, lambda x: x["line"])
    out = df.filter(F.col("known")).select(
        "snapshot_name",
        F.concat_ws("\n", F.lit(FAILURE_HEADER), F.array_join(lines, "\n")).alias("message"),
        F.size(lines).cast("int").alias("lines"))
    return out.filter(F.col("lines") > 0)


def ingest_failure_messages(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                            rules: IngestRules = DEFAULT_RULES,
                            prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Failure message per failing snapshot, each broken rule on its own line."""
    return messages_from_summary(_profiled(manifest, raw, competitions, rules, prefix), rules)


def entity_count_violations(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                            prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Snapshots whose distinct non-NULL team count is not the competition's expected count."""
    named = named_snapshots(manifest, competitions, prefix)
    found = raw.groupBy("snapshot_name").agg(F.count_distinct(spec.TEAM).alias("found"))
    out = named.join(found, "snapshot_name", "left").select(
        "snapshot_name", F.col("expected").cast("int").alias("expected"),
        F.coalesce("found", F.lit(0)).cast("long").alias("found"))
    return out.filter(F.col("expected").isNull() | (F.col("found") != F.col("expected")))


def _per_column_counts(raw: DataFrame, columns: tuple[str, ...], condition, value_name: str
                       ) -> DataFrame:
    """Per snapshot and column, rows meeting ``condition``; only positive counts are kept."""
    wide = raw.groupBy("snapshot_name").agg(
        *[F.count_if(condition(F.col(c))).alias(c) for c in columns])
    long = wide.unpivot("snapshot_name", list(columns), "column_name", value_name)
    return long.filter(F.col(value_name) > 0)


def null_stat_violations(raw: DataFrame, columns: tuple[str, ...] = MEASURES) -> DataFrame:
    """Per snapshot and measure, rows whose value is NULL or NaN."""
    return _per_column_counts(raw, columns, is_missing, "null_rows")


def minimum_violations(raw: DataFrame, lo: float = 1.0,
                       columns: tuple[str, ...] = spec.MINIMUM_CHECKED) -> DataFrame:
    """Per snapshot and column, rows below ``lo`` (NULL and NaN are not below)."""
    return _per_column_counts(raw, columns, lambda c: c < F.lit(lo), "rows_below")


def duplicate_team_violations(raw: DataFrame) -> DataFrame:
    """Team values occurring more than once in a snapshot; NULL is a value of its own."""
    return (raw.groupBy("snapshot_name", spec.TEAM).agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1))


def winpct_range_violations(raw: DataFrame, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Raw rows whose win percentage is NaN or outside [lo, hi]; NULL is not listed."""
    pct = F.col("WinPct")
    return (raw.filter(F.isnan(pct) | (pct < lo) | (pct > hi))
               .select("snapshot_name", spec.TEAM, "WinPct"))


def missing_season_snapshots(raw: DataFrame) -> DataFrame:
    """Snapshots with rows lacking the season, which a load carries as NULL."""
    season = F.col("Season") if "Season" in raw.columns else F.lit(None)
    return (raw.groupBy("snapshot_name")
               .agg(F.count_if(season.isNull()).alias("null_season_rows"),
                    F.count(F.lit(1)).alias("total_rows"))
               .filter(F.col("null_season_rows") > 0))


def snapshot_date_mismatches(raw: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """(name, stamped day) pairs whose stamp is not midnight of the name's date."""
    pairs = raw.groupBy("snapshot_name", "SnapshotDate").agg(F.count(F.lit(1)).alias("row_count"))
    day = name_date("snapshot_name", prefix)
    out = pairs.select("snapshot_name", day.alias("name_date"), "SnapshotDate", "row_count")
    same = F.col("SnapshotDate") == F.col("name_date").cast("timestamp_ntz")
    return out.filter(F.col("name_date").isNull() | ~F.coalesce(same, F.lit(False)))


def approx_team_count(raw: DataFrame, rsd: float = 0.01,
                      prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """HyperLogLog estimate of the distinct teams ever listed per competition.

    Sketches merge map-side, so the cost is one small sketch per competition
    and task however many rows the hot competition holds.
    """
    return (raw.groupBy(competition_code("snapshot_name", prefix).alias("competition_code"))
               .agg(F.approx_count_distinct(spec.TEAM, rsd).cast("double").alias("approx_teams")))


def slice_count(snapshots: DataFrame) -> Column:
    """Slices of each listed snapshot: all for a short list, one for a long one."""
    listed = F.greatest(F.lit(1), snapshots.agg(F.count(F.lit(1))).scalar())
    return F.greatest(F.lit(1), F.least(F.lit(SNAPSHOT_SLICES), F.lit(SLICE_ENTRIES) / listed)).cast("int")


def snapshot_rows(raw: DataFrame, snapshots: DataFrame, how: str = "left_semi",
                  prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Raw rows of the given snapshots, a table with ``snapshot_name`` once per snapshot.

    The rows of a snapshot are joined in slices, so a very large one is spread over
    tasks without a broadcast.  The longer the list, the fewer the slices: it has an entry for
    each, and one snapshot of very many is a small share.  A stored raw table is read only from
    the first to the last wanted day; names without a readable date have no day.
    """
    if spec.RAW_PARTITION in raw.columns:
        day = name_date("snapshot_name", prefix)
        least, greatest = (snapshots.agg(end(day)).scalar() for end in (F.min, F.max))
        stored = F.col(spec.RAW_PARTITION)
        raw = raw.filter(((stored >= least) & (stored <= greatest)) | stored.isNull()).drop(spec.RAW_PARTITION)
    slices = slice_count(snapshots)
    sliced = raw.withColumn("slice", F.pmod(F.xxhash64(spec.TEAM), slices).cast("int"))
    wanted = snapshots.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return sliced.join(wanted, ["snapshot_name", "slice"], how).drop("slice")


def failed_snapshot_rows(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                         prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Raw rows of every snapshot failing the load profile, with its profile figures."""
    failed = (snapshot_profiles(manifest, raw, competitions, prefix)
              .filter(F.col("status") == spec.FAIL)
              .select("snapshot_name", "total_rows", "distinct_teams", "null_issues"))
    return snapshot_rows(raw, failed, "inner", prefix).select(
        *spec.RAW_COLUMNS, "total_rows", "distinct_teams", "null_issues")


def stage_passed_snapshots(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                           loaded_at, prefix: str = SNAPSHOT_PREFIX,
                           profiles: DataFrame | None = None) -> DataFrame:
    """Rows of passing snapshots in fact form: dated by their name, stamped with the load time.

    ``loaded_at`` is a timestamp (or a Column).  A raw column unknown to the fact
    is an error; a missing ``Season`` becomes NULL.
    """
    if profiles is None:
        profiles = snapshot_profiles(manifest, raw, competitions, prefix)
    passed = profiles.filter(F.col("status") == spec.PASS).select("snapshot_name")
    rows = snapshot_rows(raw, passed, prefix=prefix)
    staged = rows.withColumns({
        "SnapshotDate": name_date("snapshot_name", prefix),
        "ingested_at": timestamp_value(loaded_at),
    })
    return conform(staged, spec.FACT_SCHEMA, spec.FACT_COLUMNS)


def fact_keys(fact: DataFrame, prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Distinct (competition_code, SnapshotDate) pairs held by the fact."""
    return (fact.select(competition_code("snapshot_name", prefix).alias("competition_code"),
                        "SnapshotDate")
                .distinct())


def unloaded_snapshot_rows(manifest: DataFrame, raw: DataFrame, competitions: DataFrame,
                           fact: DataFrame, loaded_at,
                           prefix: str = SNAPSHOT_PREFIX) -> DataFrame:
    """Staged rows whose competition and date the fact does not hold yet.

    The match is on (competition, date) only, so a partly loaded date is never
    completed and a corrected raw snapshot of a loaded date is never reloaded.
    """
    # Only names whose (competition, date) the fact lacks can yield rows, so
    # just those snapshots are profiled; at scale the fact holds nearly all.
    keys = fact_keys(fact, prefix).withColumnRenamed("SnapshotDate", "snapshot_date")
    names = (named_snapshots(manifest, competitions, prefix)
             .filter(F.col("snapshot_date").isNotNull())
             .join(keys, ["competition_code", "snapshot_date"], "left_anti")
             .select("snapshot_name"))
    wanted = manifest.join(names, "snapshot_name", "left_semi")
    raw_wanted = snapshot_rows(raw, names, prefix=prefix)
    return stage_passed_snapshots(wanted, raw_wanted, competitions, loaded_at, prefix)
