SELECT snapshot_name, max(landed_at) AS last_landed_at
FROM snapshot_manifest m
WHERE NOT EXISTS (SELECT 1 FROM validation_log v WHERE v.snapshot_name = m.snapshot_name)
GROUP BY snapshot_name
