WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
, per_date AS (
  SELECT competition_code, Team, SnapshotDate,
         arg_max(Wins, ingested_at) AS w, arg_max(Losses, ingested_at) AS l, arg_max(WinPct, ingested_at) AS p
  FROM sel GROUP BY 1, 2, 3
)
SELECT competition_code, Team, SnapshotDate,
       lag(SnapshotDate) OVER t AS previous_date,
       w - lag(w) OVER t AS wins_change,
       l - lag(l) OVER t AS losses_change,
       p - lag(p) OVER t AS pct_change
FROM per_date
WINDOW t AS (PARTITION BY competition_code, Team ORDER BY SnapshotDate)
