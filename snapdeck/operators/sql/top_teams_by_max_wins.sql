WITH sel AS (
  SELECT *, CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_') THEN regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) END AS competition_code FROM standings_fact
)
SELECT * FROM (
  SELECT competition_code, Team, max_wins,
         CAST(rank() OVER (PARTITION BY competition_code ORDER BY max_wins DESC) AS INTEGER) AS rank
  FROM (SELECT competition_code, Team, max(Wins) AS max_wins FROM sel GROUP BY 1, 2)
  WHERE max_wins IS NOT NULL
) WHERE rank <= 3
