WITH p AS (
  SELECT DISTINCT fetch_id, competition_id, snapshot_date, fetched_at, status_code, body
  FROM standings_payloads
), checked AS (
  SELECT *,
         CASE WHEN status_code <> 200 THEN 'status'
              WHEN body IS NULL OR regexp_matches(body, '^\s*$') THEN 'empty_body'
              WHEN NOT json_valid(body) THEN 'malformed' END AS reason
  FROM p
), u AS (
  SELECT * FROM checked WHERE reason IS NULL
)
, g AS (
  SELECT fetch_id, competition_id, snapshot_date, fetched_at,
         unnest(json_extract(body, '$.children[*]')) AS g,
         generate_subscripts(json_extract(body, '$.children[*]'), 1) AS group_index
  FROM u
), e AS (
  SELECT fetch_id, competition_id, snapshot_date, fetched_at, group_index,
         json_extract_string(g, '$.name') AS group_name,
         unnest(json_extract(g, '$.standings.entries[*]')) AS e,
         generate_subscripts(json_extract(g, '$.standings.entries[*]'), 1) AS entry_index
  FROM g
), entries AS (
  SELECT fetch_id, competition_id, snapshot_date, fetched_at, group_index, entry_index, group_name,
         json_extract_string(e, '$.team.displayName') AS Team, e
  FROM e
), stats AS (
  SELECT fetch_id, group_index, entry_index,
         json_extract_string(s, '$.name') AS stat_name, stat_index,
         CASE WHEN json_extract(s, '$.value') IS NOT NULL THEN json_extract_string(s, '$.value')
              ELSE json_extract_string(s, '$.displayValue') END AS txt
  FROM (SELECT fetch_id, group_index, entry_index,
               unnest(json_extract(e, '$.stats[*]')) AS s,
               generate_subscripts(json_extract(e, '$.stats[*]'), 1) AS stat_index
        FROM entries)
), stat_values AS (
  SELECT fetch_id, group_index, entry_index, stat_name,
         CASE WHEN isnan(TRY_CAST(txt AS DOUBLE)) THEN NULL ELSE TRY_CAST(txt AS DOUBLE) END AS value,
         CAST(count(*) OVER (PARTITION BY fetch_id, group_index, entry_index, stat_name) AS INTEGER) AS listed,
         row_number() OVER (PARTITION BY fetch_id, group_index, entry_index, stat_name ORDER BY stat_index DESC) AS rn
  FROM stats WHERE stat_name IS NOT NULL
), standing AS (
  SELECT x.fetch_id, x.competition_id, x.snapshot_date, x.fetched_at, x.group_index, x.entry_index,
         'raw_standings_' || c.code || '_' || strftime(x.snapshot_date, '%Y%m%d') AS snapshot_name,
         x.Team,
         (SELECT v.value FROM stat_values v WHERE v.rn = 1 AND v.stat_name = 'wins' AND v.fetch_id = x.fetch_id AND v.group_index = x.group_index AND v.entry_index = x.entry_index) AS Wins,
         (SELECT v.value FROM stat_values v WHERE v.rn = 1 AND v.stat_name = 'losses' AND v.fetch_id = x.fetch_id AND v.group_index = x.group_index AND v.entry_index = x.entry_index) AS Losses,
         (SELECT v.value FROM stat_values v WHERE v.rn = 1 AND v.stat_name = 'winPercent' AND v.fetch_id = x.fetch_id AND v.group_index = x.group_index AND v.entry_index = x.entry_index) AS WinPct,
         CAST(x.snapshot_date AS TIMESTAMP) AS SnapshotDate,
         c.season AS Season, c.expected_teams AS expected, c.code AS competition_code
  FROM entries x LEFT JOIN competitions c ON c.competition_id = x.competition_id
)
, resp AS (
  SELECT u.fetch_id, u.competition_id, u.snapshot_date, u.fetched_at,
         'raw_standings_' || c.code || '_' || strftime(u.snapshot_date, '%Y%m%d') AS snapshot_name,
         c.expected_teams AS expected,
         coalesce(a.total_rows, 0) AS total_rows, coalesce(a.named_teams, 0) AS named_teams,
         coalesce(a.distinct_teams, 0) AS distinct_teams,
         coalesce(a.missing_wins, 0) AS missing_wins, coalesce(a.missing_losses, 0) AS missing_losses,
         coalesce(a.missing_winpct, 0) AS missing_winpct,
         coalesce(a.below_wins, 0) AS below_wins, coalesce(a.below_losses, 0) AS below_losses
  FROM u
  LEFT JOIN competitions c ON c.competition_id = u.competition_id
  LEFT JOIN (
    SELECT fetch_id, count(*) AS total_rows, count(DISTINCT Team) AS named_teams,
           count(DISTINCT Team) + max(CASE WHEN Team IS NULL THEN 1 ELSE 0 END) AS distinct_teams,
           count(*) FILTER (WHERE Wins IS NULL) AS missing_wins,
           count(*) FILTER (WHERE Losses IS NULL) AS missing_losses,
           count(*) FILTER (WHERE WinPct IS NULL) AS missing_winpct,
           count(*) FILTER (WHERE Wins < 1) AS below_wins,
           count(*) FILTER (WHERE Losses < 1) AS below_losses
    FROM standing GROUP BY fetch_id
  ) a ON a.fetch_id = u.fetch_id
), rules AS (
  SELECT fetch_id, 1 AS ord, 'entity_count' AS rule, CAST(NULL AS VARCHAR) AS column_name FROM resp WHERE expected IS NULL OR named_teams <> expected
  UNION ALL SELECT fetch_id, 2, 'not_null', 'Wins' FROM resp WHERE missing_wins > 0
  UNION ALL SELECT fetch_id, 3, 'not_null', 'Losses' FROM resp WHERE missing_losses > 0
  UNION ALL SELECT fetch_id, 4, 'not_null', 'WinPct' FROM resp WHERE missing_winpct > 0
  UNION ALL SELECT fetch_id, 5, 'minimum', 'Wins' FROM resp WHERE below_wins > 0
  UNION ALL SELECT fetch_id, 6, 'minimum', 'Losses' FROM resp WHERE below_losses > 0
  UNION ALL SELECT fetch_id, 7, 'unique', NULL FROM resp WHERE total_rows > distinct_teams
), chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY competition_id, snapshot_date
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM resp) WHERE rn = 1
)
SELECT c.snapshot_name,
       CAST(row_number() OVER (PARTITION BY r.fetch_id ORDER BY r.ord) AS INTEGER) AS position,
       r.rule, r.column_name
FROM rules r JOIN chosen c ON c.fetch_id = r.fetch_id
