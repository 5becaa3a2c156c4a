WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
, chosen AS (
  SELECT competition_code, max(SnapshotDate) AS SnapshotDate FROM sel GROUP BY 1
), rows AS (
  SELECT s.* FROM sel s JOIN chosen c ON c.competition_code = s.competition_code AND c.SnapshotDate = s.SnapshotDate
)
SELECT snapshot_name, Team, Wins, Losses, WinPct, SnapshotDate, Season, ingested_at FROM rows
