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
SELECT t.competition_code, t.Team, t.code, v.variant
FROM (SELECT DISTINCT competition_code, Team, code FROM team_codes) t
CROSS JOIN (VALUES ('light'), ('dark')) v(variant)
WHERE NOT EXISTS (
  SELECT 1 FROM idx i
  WHERE i.competition_code = t.competition_code AND i.variant = v.variant AND lower(i.code) = lower(t.code))
