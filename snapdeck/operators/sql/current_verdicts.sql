WITH ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY snapshot_name
                            ORDER BY validated_at DESC NULLS LAST,
                                     CASE WHEN status = 'FAIL' THEN 0 ELSE 1 END,
                                     total_rows DESC, distinct_teams DESC, null_issues DESC) AS rn,
         count(*) OVER (PARTITION BY snapshot_name) AS checks
  FROM validation_log
), current AS (
  SELECT snapshot_name, total_rows, distinct_teams, null_issues, status, validated_at, checks
  FROM ranked WHERE rn = 1
)
SELECT * FROM current
