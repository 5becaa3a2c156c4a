WITH p AS (
  SELECT DISTINCT fetch_id, competition_id, snapshot_date, fetched_at, status_code, body
  FROM standings_payloads
), checked AS (
  SELECT *,
         CASE WHEN status_code <> 200 THEN 'status'
              WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'malformed' END AS reason
  FROM p
), u AS (
  SELECT * FROM checked WHERE reason IS NULL
)
, newest AS (
  SELECT * FROM (
    SELECT competition_id, snapshot_date, fetch_id, fetched_at,
           row_number() OVER (PARTITION BY competition_id, snapshot_date ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM u) WHERE rn = 1
)
SELECT k.competition_id, k.snapshot_date, n.fetch_id, n.fetched_at, k.fetches
FROM (SELECT competition_id, snapshot_date, count(DISTINCT fetch_id) AS fetches FROM p GROUP BY 1, 2) k
LEFT JOIN newest n ON n.competition_id = k.competition_id AND n.snapshot_date = k.snapshot_date
