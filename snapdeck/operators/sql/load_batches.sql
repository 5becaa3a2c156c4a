SELECT ingested_at, count(*) AS fact_rows, count(DISTINCT snapshot_name) AS snapshots,
       count(DISTINCT SnapshotDate) AS dates, min(SnapshotDate) AS first_date, max(SnapshotDate) AS last_date
FROM standings_fact
GROUP BY ingested_at
