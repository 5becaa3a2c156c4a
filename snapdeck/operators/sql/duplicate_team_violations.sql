SELECT snapshot_name, Team, count(*) AS copies
FROM raw_standings
GROUP BY snapshot_name, Team
HAVING count(*) > 1
