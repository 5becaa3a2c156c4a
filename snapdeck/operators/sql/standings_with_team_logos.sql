WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT s.snapshot_name, s.Team, s.Wins, s.Losses, s.WinPct, s.SnapshotDate, s.Season, s.ingested_at,
       (SELECT min(upper(t.code)) FROM team_codes t
        WHERE t.competition_code = s.competition_code AND t.Team = s.Team) AS TeamCode
FROM sel s
