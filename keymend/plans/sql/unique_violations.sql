WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
)
SELECT 'uuid' AS key_kind, fu AS key_value, count(*) AS count FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1
UNION ALL
SELECT 'name', fn, count(*) FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1
