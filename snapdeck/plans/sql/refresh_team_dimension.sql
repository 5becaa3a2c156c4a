WITH files AS (
  SELECT DISTINCT path, svg FROM logo_assets
), idx AS (
  SELECT regexp_extract(path, '^([^/]+)/(light|dark)/([^/]+)_([ld])\.svg$', 1) AS competition_code,
         regexp_extract(path, '^([^/]+)/(light|dark)/([^/]+)_([ld])\.svg$', 3) AS code,
         regexp_extract(path, '^([^/]+)/(light|dark)/([^/]+)_([ld])\.svg$', 2) AS variant,
         svg
  FROM files
  WHERE regexp_matches(path, '^[^/]+/light/[^/]+_l\.svg$')
     OR regexp_matches(path, '^[^/]+/dark/[^/]+_d\.svg$')
)
, uris AS (
  SELECT competition_code, code, variant,
         'data:image/svg+xml;utf8,' ||
         replace(replace(replace(replace(replace(replace(replace(replace(
           url_encode(trim(regexp_replace(svg,
             '[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+',
             ' ', 'g'), ' ')),
           '%20', ' '), '%3D', '='), '%3A', ':'), '%2F', '/'), '%3B', ';'), '%2C', ','), '%28', '('), '%29', ')')
         AS uri
  FROM idx
)
, per_code AS (
  SELECT competition_code, lower(code) AS code_key,
         min(uri) FILTER (WHERE variant = 'light') AS light,
         min(uri) FILTER (WHERE variant = 'dark') AS dark
  FROM uris GROUP BY 1, 2
), teams AS (
  SELECT t.competition_code, t.Team, t.code, p.light, p.dark
  FROM team_codes t LEFT JOIN per_code p
    ON p.competition_code = t.competition_code AND p.code_key = lower(t.code)
), accepted AS (
  SELECT t.competition_code
  FROM teams t JOIN competitions c ON c.code = t.competition_code
  GROUP BY t.competition_code, c.expected_teams
  HAVING count(DISTINCT t.Team) = c.expected_teams
     AND count(*) = count(DISTINCT t.Team)
     AND count(*) FILTER (WHERE t.light IS NULL OR t.dark IS NULL) = 0
     AND count(*) FILTER (WHERE length(t.light) > 32766 OR length(t.dark) > 32766) = 0
)
SELECT competition_code, Team, upper(code) AS TeamCode, light AS LogoUrl, dark AS LogoUrlDark
FROM teams WHERE competition_code IN (SELECT competition_code FROM accepted)
