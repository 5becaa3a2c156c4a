SELECT snapshot_name, Team, WinPct
FROM raw_standings
WHERE isnan(WinPct) OR WinPct < 0 OR WinPct > 1
