WITH fetched AS (
  SELECT 'raw_standings_' || c.code || '_' || strftime(p.snapshot_date, '%Y%m%d') AS snapshot_name, min(p.fetched_at) AS first_fetched_at
  FROM standings_payloads p JOIN competitions c USING (competition_id) GROUP BY 1
), landed AS (
  SELECT snapshot_name, min(landed_at) AS first_landed_at FROM snapshot_manifest GROUP BY 1
), checked AS (
  SELECT snapshot_name, status FROM validation_log
  QUALIFY row_number() OVER (PARTITION BY snapshot_name ORDER BY validated_at DESC NULLS LAST, status) = 1
), loaded AS (
  SELECT snapshot_name, min(ingested_at) AS first_loaded_at FROM standings_fact GROUP BY 1
)
SELECT snapshot_name,
       CASE WHEN first_loaded_at IS NOT NULL THEN 'loaded' WHEN status = 'FAIL' THEN 'failed' WHEN status = 'PASS' THEN 'passed'
            WHEN first_landed_at IS NOT NULL THEN 'landed' ELSE 'fetched' END AS stage,
       status, first_fetched_at, first_landed_at, first_loaded_at,
       (epoch_us(first_loaded_at) - epoch_us(first_landed_at)) / 3.6e9 AS hours_to_load
FROM fetched FULL JOIN landed USING (snapshot_name) FULL JOIN checked USING (snapshot_name) FULL JOIN loaded USING (snapshot_name)
