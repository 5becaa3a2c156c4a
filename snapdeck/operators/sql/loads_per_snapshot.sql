WITH loads AS (
  SELECT snapshot_name, ingested_at, count(*) AS n,
         list_sort(list(struct_pack(t := Team, w := Wins, l := Losses, p := WinPct, d := SnapshotDate, s := Season))) AS held
  FROM standings_fact GROUP BY ALL
)
SELECT snapshot_name, regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, count(*) AS loads, CAST(sum(n) AS BIGINT) AS fact_rows,
       min(ingested_at) AS first_loaded_at, max(ingested_at) AS last_loaded_at, count(DISTINCT held) = 1 AS same_rows
FROM loads GROUP BY snapshot_name
