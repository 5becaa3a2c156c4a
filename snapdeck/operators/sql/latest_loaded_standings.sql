WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
, per_date AS (
  SELECT competition_code, SnapshotDate, max(ingested_at) AS loaded FROM sel GROUP BY 1, 2
), chosen AS (
  SELECT competition_code, SnapshotDate FROM per_date p
  WHERE loaded = (SELECT max(loaded) FROM per_date q WHERE q.competition_code = p.competition_code)
), rows AS (
  SELECT s.* FROM sel s JOIN chosen c ON c.competition_code = s.competition_code AND c.SnapshotDate = s.SnapshotDate
)
SELECT snapshot_name, Team, Wins, Losses, WinPct, SnapshotDate, Season, ingested_at FROM rows
