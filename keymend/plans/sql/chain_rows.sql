WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
)
SELECT id, uuid, name FROM m
WHERE fn IN (SELECT fn FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(DISTINCT fu) >= 2)
  AND fu IN (SELECT fu FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(DISTINCT fn) >= 2)
