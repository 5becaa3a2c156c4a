WITH landed AS (
  SELECT snapshot_name, count(*) AS landings, min(landed_at) AS first_landed_at,
         max(landed_at) AS last_landed_at
  FROM snapshot_manifest
  WHERE starts_with(snapshot_name, 'raw_standings_')
  GROUP BY snapshot_name
), cat AS (
  SELECT snapshot_name,
         CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code,
         CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_[0-9]{8}$') THEN CAST(try_strptime(right(snapshot_name, 8), '%Y%m%d') AS DATE) END AS snapshot_date,
         landings, first_landed_at, last_landed_at
  FROM landed
)
, as_of AS (SELECT max(snapshot_date) AS d FROM cat),
sched AS (
  SELECT c.code AS competition_code,
         CAST(unnest(generate_series(c.opens, least(c.closes, (SELECT d FROM as_of)), INTERVAL 1 DAY)) AS DATE) AS missing_date
  FROM competitions c
)
SELECT DISTINCT competition_code, missing_date
FROM sched s
WHERE NOT EXISTS (
  SELECT 1 FROM cat
  WHERE cat.competition_code = s.competition_code AND cat.snapshot_date = s.missing_date)
