SELECT Team, Wins, Losses, WinPct, SnapshotDate, Season, ingested_at FROM standings_fact
