WITH mapped AS (
  SELECT competition_code, count(DISTINCT Team) AS mapped_teams,
         count(DISTINCT Team) FILTER (WHERE n > 1) AS repeated_teams
  FROM (SELECT competition_code, Team, count(*) OVER (PARTITION BY competition_code, Team) AS n FROM team_codes)
  GROUP BY 1
), codes AS (
  SELECT code AS competition_code FROM competitions UNION SELECT competition_code FROM team_codes
)
SELECT c.competition_code, CAST(coalesce(m.mapped_teams, 0) AS BIGINT) AS mapped_teams,
       k.expected_teams AS expected, CAST(coalesce(m.repeated_teams, 0) AS BIGINT) AS repeated_teams
FROM codes c
LEFT JOIN mapped m ON m.competition_code = c.competition_code
LEFT JOIN competitions k ON k.code = c.competition_code
WHERE k.expected_teams IS NULL OR coalesce(m.mapped_teams, 0) <> k.expected_teams
   OR coalesce(m.repeated_teams, 0) > 0
