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
, loaded AS (
  SELECT CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code, max(SnapshotDate) AS latest_date,
         max(ingested_at) AS latest_ingested_at
  FROM standings_fact GROUP BY 1
), landed_codes AS (
  SELECT competition_code, max(snapshot_date) AS latest_landed_date,
         max(last_landed_at) AS all_landed_at
  FROM cat GROUP BY 1
)
SELECT coalesce(l.competition_code, m.competition_code) AS competition_code,
       l.latest_date, l.latest_ingested_at, m.latest_landed_date,
       m.all_landed_at AS last_landed_at
FROM loaded l FULL OUTER JOIN landed_codes m ON l.competition_code = m.competition_code
WHERE l.latest_date IS NOT NULL OR m.latest_landed_date IS NOT NULL
