WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
)
SELECT fn AS name_folded, count(DISTINCT name) AS spellings, count(*) AS rows
FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(DISTINCT name) >= 2
