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
SELECT competition_code, code, variant, uri, CAST(length(uri) AS INTEGER) AS uri_length FROM uris
