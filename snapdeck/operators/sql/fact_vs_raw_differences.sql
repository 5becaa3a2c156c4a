WITH f AS (
  SELECT DISTINCT snapshot_name, Team, Wins, Losses, WinPct FROM standings_fact
)
SELECT DISTINCT f.snapshot_name, f.Team, f.Wins AS fact_wins, r.Wins AS raw_wins,
       f.Losses AS fact_losses, r.Losses AS raw_losses, f.WinPct AS fact_winpct, r.WinPct AS raw_winpct
FROM f LEFT JOIN raw_standings r ON r.snapshot_name = f.snapshot_name AND r.Team = f.Team
WHERE r.snapshot_name IS NULL
   OR f.Wins IS DISTINCT FROM r.Wins OR f.Losses IS DISTINCT FROM r.Losses
   OR f.WinPct IS DISTINCT FROM r.WinPct
