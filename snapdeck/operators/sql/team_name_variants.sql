WITH tagged AS (
  SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1) AS competition_code, Team, 1 AS r, 0 AS f, 0 AS m FROM raw_standings
  UNION ALL SELECT regexp_extract(snapshot_name, '^raw_standings_(.*)_[^_]*$', 1), Team, 0, 1, 0 FROM standings_fact
  UNION ALL SELECT competition_code, Team, 0, 0, 1 FROM team_codes
), spellings AS (
  SELECT competition_code, Team, lower(trim(regexp_replace(Team, '[\s\x{0B}\x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]+', ' ', 'g'))) AS name,
         CAST(sum(r) AS BIGINT) AS raw_rows, CAST(sum(f) AS BIGINT) AS fact_rows, CAST(sum(m) AS BIGINT) AS map_rows
  FROM tagged WHERE Team IS NOT NULL GROUP BY ALL
)
SELECT competition_code, Team, raw_rows, fact_rows, map_rows,
       first_value(Team) OVER (PARTITION BY competition_code, name ORDER BY raw_rows + fact_rows DESC, Team) AS suggested
FROM spellings QUALIFY count(*) OVER (PARTITION BY competition_code, name) > 1
