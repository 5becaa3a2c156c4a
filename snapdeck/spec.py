"""Names, schemas and defaults shared by every operator.

The defaults describe the standings feed: snapshot tables named
``raw_standings_<competition code>_<yyyyMMdd>``, the team display name as the
entity key and three measures per team.  Each operator takes these as
parameters, so another feed with other names only needs another spec.
"""

from __future__ import annotations

from dataclasses import dataclass

# Prefix of every snapshot name; the competition code and the yyyyMMdd date follow.
SNAPSHOT_PREFIX = "raw_standings_"

# Entity key and the measures a snapshot row carries.
TEAM = "Team"
MEASURES = ("Wins", "Losses", "WinPct")
# Measures that may not fall below the ingest minimum.
MINIMUM_CHECKED = ("Wins", "Losses")

# Feed stat names and the columns they fill.
STAT_COLUMNS = {"wins": "Wins", "losses": "Losses", "winPercent": "WinPct"}

# Verdict values written to the validation log.
PASS = "PASS"
FAIL = "FAIL"

# Longest text value the report can store; longer logo URIs are rejected.
MAX_URI_LENGTH = 32766

# Schemas of the stored tables.
RAW_COLUMNS = ("snapshot_name", "Team", "Wins", "Losses", "WinPct", "SnapshotDate", "Season")
#: Partition column of the stored raw table: the date in the snapshot's name.
RAW_PARTITION = "snapshot_day"
RAW_SCHEMA = (
    "snapshot_name string, Team string, Wins double, Losses double, WinPct double, "
    "SnapshotDate timestamp_ntz, Season bigint"
)
FACT_COLUMNS = (
    "snapshot_name", "Team", "Wins", "Losses", "WinPct", "SnapshotDate", "Season", "ingested_at",
)
FACT_SCHEMA = (
    "snapshot_name string, Team string, Wins double, Losses double, WinPct double, "
    "SnapshotDate date, Season bigint, ingested_at timestamp_ntz"
)
LOG_COLUMNS = ("snapshot_name", "total_rows", "distinct_teams", "null_issues", "status", "validated_at")
LOG_SCHEMA = (
    "snapshot_name string, total_rows bigint, distinct_teams bigint, null_issues bigint, "
    "status string, validated_at timestamp_ntz"
)
MANIFEST_SCHEMA = "snapshot_name string, landed_at timestamp_ntz"
PAYLOAD_SCHEMA = (
    "fetch_id bigint, competition_id bigint, snapshot_date date, fetched_at timestamp_ntz, "
    "status_code int, body string"
)
COMPETITION_SCHEMA = (
    "competition_id bigint, code string, name string, sport string, season bigint, "
    "expected_teams int, opens date, closes date"
)
TEAM_CODE_SCHEMA = "competition_code string, Team string, code string"
LOGO_ASSET_SCHEMA = "path string, svg string"
DIMENSION_SCHEMA = (
    "competition_code string, Team string, TeamCode string, LogoUrl string, LogoUrlDark string"
)


@dataclass(frozen=True)
class IngestRules:
    """Thresholds of the ingest checks.

    ``minimum`` is the least allowed value of the columns in ``minimum_columns``;
    ``check_range`` turns on the win-percentage range rule that the feed documents
    but never enforced.
    """

    minimum: float = 1.0
    minimum_columns: tuple[str, ...] = MINIMUM_CHECKED
    null_columns: tuple[str, ...] = MEASURES
    check_range: bool = False
    range_column: str = "WinPct"
    range_low: float = 0.0
    range_high: float = 1.0


@dataclass(frozen=True)
class Slicers:
    """The report's shared filter context.

    Dates and percentages are inclusive bounds; ``None`` leaves a side open.
    ``teams`` selects (or with ``exclude`` removes) exact team names; ``None``
    selects every team.
    """

    date_from: object = None
    date_to: object = None
    pct_from: float | None = None
    pct_to: float | None = None
    teams: tuple[str, ...] | None = None
    exclude: bool = False

    def is_empty(self) -> bool:
        return (
            self.date_from is None
            and self.date_to is None
            and self.pct_from is None
            and self.pct_to is None
            and self.teams is None
        )


NO_SLICERS = Slicers()
