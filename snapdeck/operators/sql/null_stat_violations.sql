SELECT * FROM (
  SELECT snapshot_name, 'Wins' AS column_name, count(*) FILTER (WHERE (Wins IS NULL OR isnan(Wins))) AS null_rows FROM raw_standings GROUP BY 1
  UNION ALL
  SELECT snapshot_name, 'Losses', count(*) FILTER (WHERE (Losses IS NULL OR isnan(Losses))) FROM raw_standings GROUP BY 1
  UNION ALL
  SELECT snapshot_name, 'WinPct', count(*) FILTER (WHERE (WinPct IS NULL OR isnan(WinPct))) FROM raw_standings GROUP BY 1
) WHERE null_rows > 0
