WITH best AS (
  SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, Team, SnapshotDate, Wins, Losses FROM standings_fact
  QUALIFY row_number() OVER (PARTITION BY competition_code, Team, SnapshotDate ORDER BY ingested_at DESC, Wins DESC, Losses DESC) = 1
), based AS (
  SELECT a.competition_code, a.Team, a.SnapshotDate, b.SnapshotDate AS base_date,
         a.Wins - b.Wins AS recent_wins, a.Losses - b.Losses AS recent_losses
  FROM best a ASOF LEFT JOIN best b
    ON a.competition_code = b.competition_code AND a.Team = b.Team AND a.SnapshotDate - 14 >= b.SnapshotDate
)
SELECT *, CASE WHEN recent_wins + recent_losses > 0 AND NOT isnan(recent_wins + recent_losses)
               THEN recent_wins / (recent_wins + recent_losses) END AS form FROM based
