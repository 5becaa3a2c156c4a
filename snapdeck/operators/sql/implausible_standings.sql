WITH profiles AS (
  SELECT snapshot_name
  FROM (SELECT DISTINCT snapshot_name FROM snapshot_manifest) n JOIN raw_standings r USING (snapshot_name)
  JOIN competitions c ON c.code = regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1)
  WHERE regexp_matches(snapshot_name, '_[0-9]{8}$') AND try_strptime(right(snapshot_name, 8), '%Y%m%d') IS NOT NULL
  GROUP BY snapshot_name, c.expected_teams
  HAVING count(*) = c.expected_teams AND count(DISTINCT Team) = c.expected_teams
     AND count(*) FILTER (WHERE coalesce(isnan(Wins) OR isnan(Losses) OR isnan(WinPct) OR Team IS NULL, true)) = 0
), rows AS (
  SELECT *, lag(snapshot_name) OVER team AS before_name, lag(Wins) OVER team AS before_wins, lag(Losses) OVER team AS before_losses
  FROM raw_standings WHERE snapshot_name IN (FROM profiles)
  WINDOW team AS (PARTITION BY regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1), Team ORDER BY right(snapshot_name, 8))
)
SELECT snapshot_name, Team, 'ratio' AS problem, WinPct AS found, Wins / (Wins + Losses) AS expected, NULL AS previous_name
FROM rows WHERE Wins + Losses <> 0 AND abs(WinPct - Wins / (Wins + Losses)) > 0.001
UNION ALL SELECT snapshot_name, Team, 'wins', Wins, before_wins, before_name FROM rows WHERE Wins < before_wins
UNION ALL SELECT snapshot_name, Team, 'losses', Losses, before_losses, before_name FROM rows WHERE Losses < before_losses
