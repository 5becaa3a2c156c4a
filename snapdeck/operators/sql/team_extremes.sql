WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT competition_code, Team, max(Wins) AS max_wins, max(Losses) AS max_losses,
       min(WinPct) AS min_pct, max(WinPct) AS max_pct,
       min(SnapshotDate) AS first_date, max(SnapshotDate) AS last_date
FROM sel GROUP BY 1, 2
