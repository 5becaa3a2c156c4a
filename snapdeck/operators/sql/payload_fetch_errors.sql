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
SELECT fetch_id, competition_id, snapshot_date, fetched_at, status_code, reason
FROM checked WHERE reason IS NOT NULL
