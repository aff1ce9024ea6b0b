WITH m AS (
  SELECT id, uuid, name, lower(uuid) AS fu,
         lower(regexp_replace(replace(name, 'İ', 'i̇'), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS fn
  FROM uuid_mapping
), nc AS (
  SELECT m.id, m.name, m.uuid, g.count, g.unique_count
  FROM m JOIN (SELECT fn, count(*) AS count, count(DISTINCT fu) AS unique_count
               FROM m WHERE fn IS NOT NULL GROUP BY fn HAVING count(*) > 1) g ON m.fn = g.fn
), uc AS (
  SELECT m.id, m.uuid, m.name, g.count, g.unique_count
  FROM m JOIN (SELECT fu, count(*) AS count, count(DISTINCT fn) AS unique_count
               FROM m WHERE fu IS NOT NULL GROUP BY fu HAVING count(*) > 1) g ON m.fu = g.fu
), ak AS (
  SELECT DISTINCT 'uuid' AS key_kind, uuid AS key_value FROM (SELECT uuid FROM nc UNION ALL SELECT uuid FROM uc) WHERE uuid IS NOT NULL
  UNION
  SELECT DISTINCT 'name', name FROM (SELECT name FROM nc UNION ALL SELECT name FROM uc) WHERE name IS NOT NULL
)
SELECT key_kind, key_value FROM ak
