SELECT max(SnapshotDate) AS latest_date, max(ingested_at) AS latest_ingested_at FROM standings_fact
