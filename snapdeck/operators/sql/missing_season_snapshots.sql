SELECT snapshot_name, count(*) FILTER (WHERE Season IS NULL) AS null_season_rows,
       count(*) AS total_rows
FROM raw_standings
GROUP BY snapshot_name
HAVING count(*) FILTER (WHERE Season IS NULL) > 0
