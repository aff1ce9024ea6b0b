WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
)
SELECT 'name' AS key_kind, fn AS key_value, count(*) AS rows, count(DISTINCT fu) AS distinct_others, min(id) AS min_id
FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1
UNION ALL
SELECT 'uuid', fu, count(*), count(DISTINCT fn), min(id)
FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1
