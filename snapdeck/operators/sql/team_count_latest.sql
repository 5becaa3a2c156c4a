WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
, latest AS (SELECT competition_code, max(SnapshotDate) AS d FROM sel GROUP BY 1)
SELECT l.competition_code, l.d AS latest_date, count(DISTINCT s.Team) AS teams
FROM latest l JOIN sel s ON s.competition_code = l.competition_code AND s.SnapshotDate = l.d
GROUP BY 1, 2
