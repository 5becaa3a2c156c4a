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
SELECT competition_code, code, variant, svg FROM idx
