WITH best AS (
  SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, Team, SnapshotDate, Wins, Losses, WinPct FROM standings_fact
  QUALIFY row_number() OVER (PARTITION BY competition_code, Team, SnapshotDate
                             ORDER BY ingested_at DESC, Wins DESC, Losses DESC, WinPct DESC) = 1
), spans AS (
  SELECT competition_code, Team, min(SnapshotDate) AS first_day FROM best GROUP BY ALL
), ends AS (
  SELECT competition_code, max(SnapshotDate) AS last_day FROM best GROUP BY ALL
), days AS (
  SELECT competition_code, Team, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans JOIN ends USING (competition_code)
)
SELECT d.competition_code, d.Team, d.day, b.Wins, b.Losses, b.WinPct, b.SnapshotDate AS source_date
FROM days d ASOF JOIN best b ON d.competition_code = b.competition_code AND d.Team = b.Team AND d.day >= b.SnapshotDate
