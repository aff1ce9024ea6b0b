WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), pos AS (
  SELECT id, row_number() OVER (ORDER BY id) - 1 AS p FROM uuid_mapping WHERE id IS NOT NULL
), w AS (
  SELECT id AS w FROM pos WHERE p = (SELECT (9 * count(*)) // 10 FROM uuid_mapping WHERE id IS NOT NULL)
), gn AS (
  SELECT fn FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1 AND max(id) > (SELECT w FROM w)
), gu AS (
  SELECT fu FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1 AND max(id) > (SELECT w FROM w)
)
SELECT id, uuid, name FROM m WHERE fn IN (SELECT fn FROM gn) OR fu IN (SELECT fu FROM gu)
