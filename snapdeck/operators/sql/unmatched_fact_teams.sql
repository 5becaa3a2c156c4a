WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT competition_code, Team, count(*) AS fact_rows
FROM sel s
WHERE NOT EXISTS (SELECT 1 FROM team_codes t WHERE t.competition_code = s.competition_code AND t.Team = s.Team)
GROUP BY 1, 2
