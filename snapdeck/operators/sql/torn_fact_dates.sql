WITH per_date AS (
  SELECT CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code,
         SnapshotDate, Team, ingested_at
  FROM standings_fact
), g AS (
  SELECT competition_code, SnapshotDate, count(*) AS fact_rows, count(DISTINCT Team) AS teams,
         count(DISTINCT ingested_at) AS loads
  FROM per_date GROUP BY 1, 2
)
SELECT g.competition_code, g.SnapshotDate, g.fact_rows, g.teams, g.loads, c.expected_teams AS expected
FROM g LEFT JOIN competitions c ON c.code = g.competition_code
WHERE c.expected_teams IS NULL OR g.teams <> c.expected_teams OR g.fact_rows <> g.teams
