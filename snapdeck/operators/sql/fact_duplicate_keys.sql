SELECT snapshot_name, Team, count(*) AS copies, count(DISTINCT ingested_at) AS loads,
       (min(Wins) IS NOT DISTINCT FROM max(Wins) AND min(Losses) IS NOT DISTINCT FROM max(Losses)
        AND min(WinPct) IS NOT DISTINCT FROM max(WinPct)) AS same_values
FROM standings_fact
GROUP BY snapshot_name, Team
HAVING count(*) > 1
