WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT competition_code, Team, avg(WinPct) AS avg_pct
FROM sel GROUP BY 1, 2
HAVING avg(WinPct) >= 0.5
