WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code
  FROM standings_fact
), latest AS (
  SELECT competition_code, Team, SnapshotDate,
         arg_max(Wins, ingested_at) AS Wins, arg_max(Losses, ingested_at) AS Losses
  FROM sel WHERE Team IS NOT NULL GROUP BY 1, 2, 3
), lead AS (
  SELECT competition_code, SnapshotDate, max(Wins - Losses) AS lead FROM latest GROUP BY 1, 2
)
SELECT l.competition_code, l.SnapshotDate, l.Team, l.Wins, l.Losses,
       (d.lead - (l.Wins - l.Losses)) / 2 AS games_behind
FROM latest l JOIN lead d ON d.competition_code = l.competition_code AND d.SnapshotDate = l.SnapshotDate
