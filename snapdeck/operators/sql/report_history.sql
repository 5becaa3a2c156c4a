WITH f AS (
  SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, Team, SnapshotDate, ingested_at,
         CASE WHEN isnan(Wins) THEN '-inf'::DOUBLE ELSE Wins END AS rated
  FROM standings_fact
), days AS (
  SELECT competition_code, CAST(unnest(generate_series(CAST(min(ingested_at) AS DATE), (SELECT CAST(max(ingested_at) AS DATE) FROM f), INTERVAL 1 DAY)) AS DATE) AS day
  FROM f GROUP BY competition_code
), shown AS (
  SELECT d.competition_code, d.day, max(f.SnapshotDate) AS latest_date, count(DISTINCT Team) AS teams, max(rated) AS most,
         min(struct_pack(below := -rated, team := Team)).team AS team
  FROM days d JOIN f ON f.competition_code = d.competition_code AND f.ingested_at < d.day + 1
  GROUP BY ALL
)
SELECT competition_code, day, latest_date, CAST(day - latest_date AS INTEGER) AS age_days, teams,
       CASE WHEN most = '-inf'::DOUBLE THEN 'nan'::DOUBLE ELSE most END AS most_wins, team
FROM shown
