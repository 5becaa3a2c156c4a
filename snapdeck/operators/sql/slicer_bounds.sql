WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT competition_code, min(SnapshotDate) AS min_date, max(SnapshotDate) AS max_date,
       min(WinPct) FILTER (WHERE NOT isnan(WinPct)) AS min_pct,
       max(WinPct) FILTER (WHERE NOT isnan(WinPct)) AS max_pct
FROM sel GROUP BY 1
