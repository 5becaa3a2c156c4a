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
SELECT snapshot_name,
       CASE WHEN snapshot_date IS NULL THEN 'bad_date' ELSE 'unknown_competition' END AS reason
FROM cat
WHERE snapshot_date IS NULL
   OR NOT EXISTS (SELECT 1 FROM competitions c WHERE c.code = cat.competition_code)
