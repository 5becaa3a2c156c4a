WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code
  FROM standings_fact
), latest AS (
  SELECT competition_code, Team, SnapshotDate, arg_max(WinPct, ingested_at) AS WinPct
  FROM sel WHERE Team IS NOT NULL GROUP BY 1, 2, 3
), ranked AS (
  SELECT * FROM latest WHERE WinPct IS NOT NULL AND NOT isnan(WinPct)
)
SELECT competition_code, SnapshotDate, Team, WinPct,
       CAST(rank() OVER (PARTITION BY competition_code, SnapshotDate ORDER BY WinPct DESC) AS INTEGER) AS position,
       count(*) OVER (PARTITION BY competition_code, SnapshotDate) AS teams
FROM ranked
