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
, sums AS (
  SELECT competition_code, Team, coalesce(sum(WinPct), 0) AS s FROM rows GROUP BY 1, 2
), hi AS (SELECT competition_code, max(s) AS hi FROM sums GROUP BY 1)
SELECT x.competition_code, x.Team, x.s AS pct_sum,
       CASE WHEN x.s <= 0.499 THEN -1.0
            WHEN x.s < 0.5 THEN (x.s - 0.5) / 0.001
            WHEN h.hi = 0.5 THEN 0.0
            ELSE (x.s - 0.5) / (h.hi - 0.5) END AS score
FROM sums x JOIN hi h ON h.competition_code = x.competition_code
