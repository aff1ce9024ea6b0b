-- White space: the characters with the Unicode White_Space property.
WITH m AS (
  SELECT id, name, lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn FROM uuid_mapping
), pad AS (
  SELECT id, name, regexp_replace(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS trimmed
  FROM m WHERE name IS NOT NULL AND (regexp_matches(name, '^[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR regexp_matches(name, '[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$'))
)
SELECT id, name, trimmed,
       lower(regexp_replace(replace(trimmed, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) IN (SELECT fn FROM m WHERE fn IS NOT NULL) AS clash
FROM pad
