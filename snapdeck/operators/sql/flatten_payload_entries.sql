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
SELECT fetch_id, CAST(group_index AS INTEGER) AS group_index, CAST(entry_index AS INTEGER) AS entry_index,
       group_name, Team, CAST(coalesce(json_array_length(e, '$.stats'), 0) AS INTEGER) AS stat_count
FROM entries
