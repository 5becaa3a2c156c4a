WITH profiles AS (
  SELECT snapshot_name
  FROM (SELECT DISTINCT snapshot_name FROM snapshot_manifest) n JOIN raw_standings r USING (snapshot_name)
  JOIN competitions c ON c.code = regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1)
  WHERE regexp_matches(snapshot_name, '_[0-9]{8}$') AND try_strptime(right(snapshot_name, 8), '%Y%m%d') IS NOT NULL
  GROUP BY snapshot_name, c.expected_teams
  HAVING count(*) = c.expected_teams AND count(DISTINCT Team) = c.expected_teams
     AND count(*) FILTER (WHERE coalesce(isnan(Wins) OR isnan(Losses) OR isnan(WinPct) OR Team IS NULL, true)) = 0
), passed AS (
  SELECT snapshot_name FROM profiles WHERE snapshot_name IN (SELECT snapshot_name FROM standings_fact)
), now AS (
  SELECT max(ingested_at) + INTERVAL 1 DAY AS moment FROM standings_fact
), loads AS (
  SELECT snapshot_name, Team, ingested_at AS moment, true AS listed, Wins, Losses, WinPct FROM standings_fact
  QUALIFY row_number() OVER (PARTITION BY snapshot_name, Team, ingested_at ORDER BY Wins DESC, Losses DESC, WinPct DESC) = 1
), events AS (
  SELECT * FROM loads
  UNION ALL SELECT snapshot_name, Team, now.moment, true, Wins, Losses, WinPct FROM now, raw_standings
  WHERE snapshot_name IN (FROM passed)
  UNION ALL SELECT DISTINCT l.snapshot_name, l.Team, now.moment, false, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
  FROM now, loads l
  WHERE snapshot_name IN (FROM passed) AND NOT EXISTS (SELECT 1 FROM raw_standings r WHERE r.snapshot_name = l.snapshot_name AND r.Team = l.Team)
), changed AS (
  SELECT * FROM events
  QUALIFY struct_pack(a := listed, w := Wins, l := Losses, p := WinPct) IS DISTINCT FROM
          lag(struct_pack(a := listed, w := Wins, l := Losses, p := WinPct)) OVER (PARTITION BY snapshot_name, Team ORDER BY moment)
), numbered AS (
  SELECT *, lead(moment) OVER team AS valid_to, row_number() OVER team AS version
  FROM changed WINDOW team AS (PARTITION BY snapshot_name, Team ORDER BY moment)
)
SELECT snapshot_name, Team, CAST(version AS INTEGER) AS version, Wins, Losses, WinPct, moment AS valid_from, valid_to
FROM numbered WHERE listed
