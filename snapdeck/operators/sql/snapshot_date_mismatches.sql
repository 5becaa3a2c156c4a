SELECT snapshot_name, name_date, SnapshotDate, row_count FROM (
  SELECT snapshot_name, SnapshotDate, count(*) AS row_count,
         CASE WHEN regexp_matches(snapshot_name, '^raw_standings_.*_[0-9]{8}$') THEN CAST(try_strptime(right(snapshot_name, 8), '%Y%m%d') AS DATE) END AS name_date
  FROM raw_standings GROUP BY snapshot_name, SnapshotDate
) WHERE name_date IS NULL OR SnapshotDate <> CAST(name_date AS TIMESTAMP)
