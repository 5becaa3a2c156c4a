SELECT * FROM (
  SELECT snapshot_name, 'Wins' AS column_name, count(*) FILTER (WHERE Wins < 1) AS rows_below FROM raw_standings GROUP BY 1
  UNION ALL
  SELECT snapshot_name, 'Losses', count(*) FILTER (WHERE Losses < 1) FROM raw_standings GROUP BY 1
) WHERE rows_below > 0
