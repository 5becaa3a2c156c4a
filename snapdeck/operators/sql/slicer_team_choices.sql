WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT competition_code, Team, count(*) AS fact_rows FROM sel WHERE Team IS NOT NULL GROUP BY 1, 2
